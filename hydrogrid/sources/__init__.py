"""Scans and sinks: Parquet tables, staged granules, catalog documents, CSV."""
