"""Approved views and batch execution of metric calls."""
