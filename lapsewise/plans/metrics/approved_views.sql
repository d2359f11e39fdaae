-- uses: risk_exposure
SELECT msno, cutoff_date, churn, label_censored, payment_plan_days, city, gender, registered_via,
    tenure_since_registration_days, calibrated_churn_probability, revenue_exposure_30d,
    make_date(year(cutoff_date), month(cutoff_date), 1) AS cutoff_month
FROM risk_exposure
