"""Corpus operators that prepare text for language-model training."""
