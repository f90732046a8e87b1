"""Data quality metrics for source tables, and quality gates that block jobs when a check fails."""
