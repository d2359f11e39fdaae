-- uses: feature_table
SELECT msno, cutoff_date, last_activity_date, tenure_since_registration_days
FROM feature_table
WHERE least(cutoff_date - last_activity_date - 1, tenure_since_registration_days) < 0
