"""Table operators composed from Spark's DataFrame API."""
