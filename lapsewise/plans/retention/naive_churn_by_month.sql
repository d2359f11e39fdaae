WITH expiries AS (
    SELECT membership_expire_date AS expiry, (
        SELECT min(n.transaction_date) FROM payment_transactions n
        WHERE n.msno = t.msno AND n.transaction_date > t.membership_expire_date
    ) AS next_payment
    FROM payment_transactions t
)
SELECT date_trunc('month', expiry)::DATE AS expire_month,
    count(*) AS n,
    count(*) FILTER (next_payment IS NULL OR next_payment - expiry > 30) AS n_not_renewed,
    n_not_renewed / n AS naive_churn_rate
FROM expiries
WHERE expiry + 30 <= (SELECT max(transaction_date) FROM payment_transactions)
GROUP BY 1
