-- uses: snapshot_labels
WITH labelled AS (
    SELECT *, cutoff_date - spell_start AS days FROM snapshot_labels WHERE churn IS NOT NULL
), listed AS (
    SELECT 'plan' AS breakdown, payment_plan_days::VARCHAR AS segment, churn FROM labelled
    UNION ALL
    SELECT 'tenure',
        ['0-30d', '31-90d', '91-180d', '181-365d', '365d+'][1 + len([e FOR e IN [30, 90, 180, 365] IF days > e])], churn
    FROM labelled
    UNION ALL
    SELECT 'cohort', strftime(registration_init_time, '%Y-%m'), churn FROM labelled JOIN members USING (msno)
), counted AS (
    SELECT breakdown, segment, count(*) AS n, sum(churn)::BIGINT AS n_churn, avg(churn) AS p, 1.96::DOUBLE AS z
    FROM listed
    GROUP BY breakdown, segment
)
SELECT breakdown, segment, n, n_churn, p AS churn_rate,
    if(p = 0, 0, (2 * n * p + z * z - z * sqrt(z * z + 4 * n * p * (1 - p))) / (2 * (n + z * z))) AS ci_low,
    least(1, (2 * n * p + z * z + z * sqrt(z * z + 4 * n * p * (1 - p))) / (2 * (n + z * z))) AS ci_high
FROM counted
