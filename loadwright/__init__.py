"""Spark jobs for warehouse table transfers, type conversion, audits, quality gates and lineage impact analysis."""

__version__ = "0.1.0"
