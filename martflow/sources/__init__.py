"""Scans and sinks: Parquet tables, landing CSV drops and CSV reports."""
