"""Corpus deduplication: near-duplicate documents and repeated substrings."""
