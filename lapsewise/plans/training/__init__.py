"""Training, tuning and comparing churn models."""
