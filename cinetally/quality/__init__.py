"""Data quality checks on loaded records: profiling, integrity, plausibility and duplicates."""
