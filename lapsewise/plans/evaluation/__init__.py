"""Evaluation and recalibration of stored scores."""
