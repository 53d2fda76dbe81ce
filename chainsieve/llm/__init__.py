"""Operators that prepare text and embeddings for language model training. No other package depends on them."""
