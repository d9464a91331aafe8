"""Operators that prepare text and chat corpora for language-model training."""
