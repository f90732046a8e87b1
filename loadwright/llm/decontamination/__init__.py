"""Detect and remove training documents that overlap verbatim with benchmark items."""
