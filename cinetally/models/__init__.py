"""Machine learning models trained on the current catalogue."""
