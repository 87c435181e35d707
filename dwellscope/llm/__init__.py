"""Corpus preparation for LLM training: filtering, deduplication, decontamination and packing."""
