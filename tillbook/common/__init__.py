"""Domain-independent Spark utilities."""
