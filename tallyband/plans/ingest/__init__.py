"""Ingest SQLite and CSV exports into typed Parquet tables."""
