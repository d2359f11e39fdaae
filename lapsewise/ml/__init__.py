"""Training, calibrating and evaluating churn models."""
