"""Membership lifecycle, churn and revenue-at-risk analytics for subscription services, on Spark."""

__version__ = "0.1.0"
