"""Packing documents into fixed-capacity token sequences."""
