-- uses: member_snapshots
WITH banded AS (
    SELECT *, 5 - len([e FOR e IN [30, 90, 180, 365] IF tenure_since_registration_days <= e])::INT AS band
    FROM member_snapshots
    WHERE churn IS NOT NULL
)
SELECT payment_plan_days, ['0-30d', '31-90d', '91-180d', '181-365d', '365d+'][band] AS tenure_band,
    band AS tenure_band_sort, count(*) AS n, avg(churn) AS churn_rate, avg(1 - churn) AS retention_rate
FROM banded
GROUP BY ALL
