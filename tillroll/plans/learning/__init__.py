"""Machine learning and text mining jobs that reduce manual review."""
