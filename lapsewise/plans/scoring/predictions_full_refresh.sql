-- uses: saved_model_scores, saved_model_contributions
SELECT msno, cutoff_date, calibrated_churn_probability, model_version,
    string_agg(printf('%s:%+.3f', input_name, contribution), ', ' ORDER BY driver_rank) AS top_contributing_features
FROM saved_model_scores JOIN saved_model_contributions USING (msno, cutoff_date)
GROUP BY ALL
