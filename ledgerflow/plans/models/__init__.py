"""Models trained on historical deposits."""
