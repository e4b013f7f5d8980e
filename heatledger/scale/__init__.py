"""Utilities for exact, parallel computation on data with heavily skewed keys."""
