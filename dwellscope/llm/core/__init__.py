"""Shared utilities for corpus operators: documents, flat arrays, words, counts and thresholds."""
