"""Readers and writers for Parquet, CSV, downloaded files and incremental tables."""
