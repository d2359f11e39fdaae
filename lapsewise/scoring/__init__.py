"""Applying a saved churn model to snapshots, requests and what-if scenarios."""
