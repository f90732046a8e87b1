"""Spec-driven transfers into the warehouse and the lakehouse, and copies to and from databases."""
