"""Cleaning and preparation of text corpora for language-model training."""
