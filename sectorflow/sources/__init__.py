"""Readers and writers for Parquet, CSV, JSON mappings, workbooks and shared scratch storage."""
