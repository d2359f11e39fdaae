-- uses: risk_exposure
SELECT msno, cutoff_date, payment_plan_days, calibrated_churn_probability,
    if(calibrated_churn_probability < 0.3, 'Low', if(calibrated_churn_probability < 0.7, 'Medium', 'High'))
        AS risk_tier,
    expected_next_renewal_value_30d, revenue_exposure_30d, top_contributing_features
FROM risk_exposure
QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY msno) AND revenue_exposure_30d IS NOT NULL
