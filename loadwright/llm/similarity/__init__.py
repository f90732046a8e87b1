"""Self-join a corpus on the Jaccard similarity of word n-grams."""
