"""Readers and writers for Parquet exports, CSV folders, uploaded files, the report and stored tables."""
