-- uses: current_risk, explanation_entries
WITH entries AS (
    SELECT *, if(contains(input_name, '__'), input_name[strpos(input_name, '__') + 2:], input_name) AS feature
    FROM explanation_entries
)
SELECT msno, cutoff_date, calibrated_churn_probability, expected_next_renewal_value_30d, entry_no, input_name, feature,
    coalesce(caption, replace(feature, '_', ' ')) AS caption,
    contribution, if(contribution > 0, 'up', 'down') AS direction
FROM current_risk JOIN entries USING (msno, cutoff_date) LEFT JOIN feature_labels USING (feature)
