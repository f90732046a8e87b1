"""Data lineage across the catalog's jobs, tables and reports."""
