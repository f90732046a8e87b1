"""Synthetic customer data for test environments: generated, learned from real rows, or written by a model."""
