"""Operators and queries for preparing text corpora for model training."""
