"""Readers and writers for delivered CSV files, Parquet tables, databases and stored results."""
