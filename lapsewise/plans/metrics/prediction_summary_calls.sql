-- uses: valid_calls, call_group_rows
SELECT call_id, count(msno) AS n,
    quantile_cont(calibrated_churn_probability, 0.1) AS p10,
    quantile_cont(calibrated_churn_probability, 0.5) AS p50,
    quantile_cont(calibrated_churn_probability, 0.9) AS p90,
    avg(calibrated_churn_probability) AS mean_risk,
    count(revenue_exposure_30d) AS n_with_exposure,
    sum(revenue_exposure_30d)::DECIMAL(24, 2) AS total_exposure,
    avg(revenue_exposure_30d) AS mean_exposure
FROM valid_calls LEFT JOIN call_group_rows USING (call_id)
WHERE tool = 'get_prediction_summary'
GROUP BY call_id
