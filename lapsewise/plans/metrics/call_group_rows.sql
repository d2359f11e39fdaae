-- uses: valid_calls, risk_exposure
WITH asked AS (
    SELECT call_id, metric, 'a' AS side, period_start, period_end, segment_column, segment_value FROM valid_calls
    UNION ALL
    SELECT call_id, metric, 'b', b_period_start, b_period_end, b_segment_column, b_segment_value
    FROM valid_calls
    WHERE tool = 'compare_segments'
)
SELECT call_id, side, r.*, CASE metric
    WHEN 'churn_rate' THEN churn::DOUBLE
    WHEN 'renewal_rate' THEN 1 - churn
    WHEN 'avg_predicted_risk' THEN calibrated_churn_probability
    WHEN 'avg_revenue_exposure' THEN revenue_exposure_30d
END AS measure
FROM asked JOIN risk_exposure r ON cutoff_date BETWEEN period_start AND period_end
WHERE segment_column IS NULL OR segment_value = CASE segment_column
    WHEN 'payment_plan_days' THEN payment_plan_days::VARCHAR
    WHEN 'city' THEN city::VARCHAR
    WHEN 'gender' THEN gender
    WHEN 'registered_via' THEN registered_via::VARCHAR
END
