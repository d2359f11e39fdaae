-- uses: split_rows
SELECT split, count(*) AS n, sum(churn)::BIGINT AS n_churn, avg(churn) AS churn_rate,
    min(cutoff_date) AS first_cutoff, max(cutoff_date) AS last_cutoff
FROM split_rows
GROUP BY split
