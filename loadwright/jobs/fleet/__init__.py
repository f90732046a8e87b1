"""Waste truck fleet jobs for route transactions, vehicle status and incident tickets."""
