"""Detection of documents that quote or paraphrase benchmark items."""
