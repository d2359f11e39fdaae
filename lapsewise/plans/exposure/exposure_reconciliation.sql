-- uses: risk_exposure
SELECT count(*) AS n_rows,
    count(*) FILTER (excluded_nonpositive_value) AS n_nonpositive,
    count(*) FILTER (excluded_irregular_plan) AS n_irregular,
    count(revenue_exposure_30d) AS n_with_exposure,
    sum(revenue_exposure_30d)::DECIMAL(24, 2) AS total_exposure,
    sum(calibrated_churn_probability * actual_amount_paid * 30 / nullif(payment_plan_days, 0))
        FILTER (revenue_exposure_30d IS NOT NULL) AS recomputed_total
FROM risk_exposure
