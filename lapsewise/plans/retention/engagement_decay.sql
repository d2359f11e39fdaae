-- uses: snapshot_labels, activity_features
WITH outcomes AS (
    SELECT churn, count(*) AS n, avg(total_secs_30d) AS mean_secs, stddev_samp(total_secs_30d) AS sd_secs,
        avg(active_days_30d) AS mean_active_days
    FROM snapshot_labels JOIN activity_features USING (msno, cutoff_date)
    WHERE churn IS NOT NULL
    GROUP BY churn
)
SELECT *, (
    SELECT CASE
        WHEN count(*) < 2 THEN NULL
        WHEN coalesce(max(sd_secs), 0) = 0 THEN 0
        ELSE sum(if(churn = 0, mean_secs, -mean_secs)) / sqrt(sum((n - 1) * sd_secs * sd_secs) / (sum(n) - 2))
    END FROM outcomes
) AS cohens_d
FROM outcomes
