-- uses: distinct_transactions
SELECT * FROM distinct_transactions
