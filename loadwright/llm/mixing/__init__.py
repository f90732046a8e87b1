"""Reweight a corpus so that each source contributes a target number of tokens."""
