"""Models trained on the stored measurements."""
