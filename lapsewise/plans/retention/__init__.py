"""Churn analyses and subscription marts."""
