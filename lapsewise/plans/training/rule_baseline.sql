-- uses: split_rows
WITH test AS (
    SELECT churn, coalesce(is_auto_renew = 0, false) AS flagged,
        row_number() OVER (ORDER BY flagged DESC, msno, cutoff_date) <= greatest(1, count(*) OVER () // 20) AS reviewed
    FROM split_rows
    WHERE split = 'test'
)
SELECT count(*) AS n, count(*) FILTER (churn = 1) AS n_churn, count(*) FILTER (flagged) AS n_flagged,
    coalesce(avg(churn) FILTER (flagged), 0) AS rule_precision,
    coalesce(avg(flagged::INT) FILTER (churn = 1), 0) AS rule_recall,
    coalesce(avg(churn) FILTER (reviewed), 0) AS precision_at_5pct,
    coalesce(avg(reviewed::INT) FILTER (churn = 1), 0) AS recall_at_5pct
FROM test
