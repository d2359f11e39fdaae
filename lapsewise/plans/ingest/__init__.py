"""Ingestion of raw exports and delivered transaction files."""
