SELECT * FROM saved_models ORDER BY model_version DESC LIMIT 1
