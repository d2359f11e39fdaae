"""Readers for raw tables and CSV files, and atomic storage for results."""
