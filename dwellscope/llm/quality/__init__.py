"""Quality filtering using rules and anomaly detection, or similarity to a target corpus."""
