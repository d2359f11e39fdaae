-- uses: split_rows
SELECT msno, cutoff_date, split, churn, calibrated_churn_probability AS score
FROM split_rows JOIN model_predictions USING (msno, cutoff_date)
