-- uses: scored_rows
WITH placed AS (
    SELECT *,
        avg(churn) OVER (PARTITION BY split ORDER BY score DESC) AS precision_here,
        sum(1 - churn) OVER (PARTITION BY split ORDER BY score) - sum(1 - churn) OVER (PARTITION BY split, score) / 2
            AS renewers_beaten,
        row_number() OVER (PARTITION BY split ORDER BY score DESC, msno, cutoff_date)
            <= greatest(1, count(*) OVER (PARTITION BY split) // 20) AS reviewed
    FROM scored_rows
)
SELECT split, count(*) AS n, sum(churn)::BIGINT AS n_churn,
    avg(precision_here) FILTER (churn = 1) AS average_precision,
    avg(renewers_beaten) FILTER (churn = 1) / nullif(sum(1 - churn), 0) AS roc_auc,
    avg(churn) FILTER (reviewed) AS precision_at_5pct,
    avg(reviewed::INT) FILTER (churn = 1) AS recall_at_5pct,
    avg((score - churn) ** 2) AS brier
FROM placed
GROUP BY split
