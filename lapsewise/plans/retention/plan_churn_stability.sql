-- uses: snapshot_labels
WITH labelled AS (
    SELECT *, min(cutoff_date) OVER () + ((max(cutoff_date) OVER () - min(cutoff_date) OVER ()) // 2)::INT AS midpoint
    FROM snapshot_labels
    WHERE churn IS NOT NULL
)
SELECT if(cutoff_date < midpoint, 'first', 'second') AS half, payment_plan_days, midpoint,
    count(*) AS n, sum(churn)::BIGINT AS n_churn, avg(churn) AS churn_rate
FROM labelled
GROUP BY ALL
