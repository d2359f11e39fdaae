SELECT (SELECT max(model_version) FROM saved_models) AS model_version,
    count(*) AS n_scored, max(cutoff_date) AS latest_cutoff_date, avg(calibrated_churn_probability) AS mean_probability
FROM model_predictions
