"""Column functions and small per-batch helpers used inside Spark tasks."""
