-- uses: current_risk
SELECT payment_plan_days, len([b FOR b IN range(1, 10) IF calibrated_churn_probability >= b / 10])::INT AS risk_bin,
    count(*) AS n, sum(revenue_exposure_30d)::DECIMAL(24, 2) AS total_exposure
FROM current_risk
GROUP BY 1, 2
