"""Storage layer for staging tables on shared storage and for published results."""
