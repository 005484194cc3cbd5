"""Load, validate, maintain and analyse a film and television catalogue with PySpark."""
