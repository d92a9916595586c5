"""Operators that prepare text and embedding collections for language-model training."""
