"""Profiling of the raw tables and validation of the rebuilt labels."""
