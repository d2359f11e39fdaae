"""Staging, membership spells and churn labels."""
