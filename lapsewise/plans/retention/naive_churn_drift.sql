-- uses: naive_churn_by_month
WITH kept AS (FROM naive_churn_by_month WHERE n >= 100)
SELECT count(*) AS n_months, min(expire_month) AS first_month, max(expire_month) AS last_month,
    (SELECT avg(naive_churn_rate) FROM (FROM kept ORDER BY expire_month LIMIT 12)) AS first_12_avg,
    (SELECT avg(naive_churn_rate) FROM (FROM kept ORDER BY expire_month DESC LIMIT 12)) AS last_12_avg
FROM kept
