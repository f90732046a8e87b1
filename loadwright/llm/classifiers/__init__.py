"""Document classifiers that average learned embeddings of words and character n-grams (Joulin et al., 2017)."""
