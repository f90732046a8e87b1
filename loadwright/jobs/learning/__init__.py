"""Machine learning jobs for label imputation, volume thresholds and semantic column tagging."""
