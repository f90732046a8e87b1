"""Retail point-of-sale jobs: casting raw strings, loading the sales tables and building reports."""
