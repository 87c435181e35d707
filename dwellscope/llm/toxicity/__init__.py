"""Document toxicity classification."""
