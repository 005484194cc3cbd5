"""Jobs that write tables: loading and merging deliveries, and publishing derived tables."""
