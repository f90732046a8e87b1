"""Filter documents using count-based heuristics and their perplexity under a per-language model."""
