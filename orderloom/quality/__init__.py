"""Data quality checks and profiling for the feed before a load and for the tables after it."""
