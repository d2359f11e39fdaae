-- uses: risk_exposure
WITH settled AS (
    SELECT *, date_trunc('month', cutoff_date)::DATE AS cutoff_month, unnest(['probability', 'exposure']) AS ranking,
        churn * expected_next_renewal_value_30d AS lapsed
    FROM risk_exposure
    WHERE churn IS NOT NULL AND revenue_exposure_30d IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY cutoff_month, ranking
        ORDER BY if(ranking = 'exposure', revenue_exposure_30d, calibrated_churn_probability) DESC, msno, cutoff_date
    ) <= greatest(1, count(*) OVER (PARTITION BY cutoff_month, ranking) // 20) AS queued
    FROM settled
)
SELECT cutoff_month, ranking, count(*) AS n, count(*) FILTER (churn = 1) AS n_churn,
    sum(revenue_exposure_30d)::DECIMAL(24, 2) AS total_exposure, sum(lapsed)::DECIMAL(24, 2) AS lapsed_value,
    greatest(1, count(*) // 20) AS k, count(*) FILTER (queued AND churn = 1) AS n_churn_in_queue,
    (sum(lapsed) FILTER (queued))::DECIMAL(24, 2) AS lapsed_value_in_queue,
    lapsed_value_in_queue::DOUBLE / nullif(lapsed_value, 0)::DOUBLE AS value_recall
FROM ranked
GROUP BY cutoff_month, ranking
