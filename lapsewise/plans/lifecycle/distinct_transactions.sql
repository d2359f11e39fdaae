SELECT DISTINCT * FROM payment_transactions
