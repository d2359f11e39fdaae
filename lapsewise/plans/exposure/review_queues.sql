-- uses: current_risk
WITH ranked AS (
    SELECT 'probability' AS ranking,
        row_number() OVER (ORDER BY calibrated_churn_probability DESC, msno) AS queue_rank, *
    FROM current_risk
    UNION ALL
    SELECT 'exposure', row_number() OVER (ORDER BY revenue_exposure_30d DESC, msno), * FROM current_risk
)
SELECT * EXCLUDE (payment_plan_days, risk_tier)
FROM ranked
WHERE queue_rank = 1 OR queue_rank * 20 <= (SELECT count(*) FROM current_risk)
