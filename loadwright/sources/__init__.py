"""Readers for Parquet tables, relational databases and CSV files."""
