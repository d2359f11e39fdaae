"""Scoring with the saved model."""
