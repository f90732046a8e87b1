"""Shared executor-side utilities for size-bounded Arrow batches and NumPy-based tokenization."""
