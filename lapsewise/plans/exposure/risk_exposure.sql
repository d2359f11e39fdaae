-- uses: member_snapshots
WITH flagged AS (
    SELECT msno, cutoff_date, churn, label_censored, city, gender, registered_via, tenure_since_registration_days,
        payment_plan_days, actual_amount_paid, calibrated_churn_probability, model_version, top_contributing_features,
        actual_amount_paid <= 0 AS excluded_nonpositive_value,
        payment_plan_days NOT IN (7, 30, 90, 180, 410) AS excluded_irregular_plan,
        if(excluded_nonpositive_value OR excluded_irregular_plan, NULL, (actual_amount_paid * 100)::HUGEINT) AS cents,
        1000000000000000::HUGEINT AS unit
    FROM member_snapshots LEFT JOIN model_predictions USING (msno, cutoff_date)
)
-- Whole numbers throughout: (2a + b) // 2b is a / b rounded half up.
SELECT * EXCLUDE (cents, unit),
    (((60 * cents + payment_plan_days) // nullif(2::HUGEINT * payment_plan_days, 0))::BIGINT * 0.01)::DECIMAL(14, 2)
        AS expected_next_renewal_value_30d,
    (((60 * cents * round(calibrated_churn_probability * unit)::HUGEINT + payment_plan_days * unit)
        // nullif(2::HUGEINT * payment_plan_days * unit, 0))::BIGINT * 0.01)::DECIMAL(14, 2)
        AS revenue_exposure_30d
FROM flagged
