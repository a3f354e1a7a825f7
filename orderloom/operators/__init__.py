"""DataFrame operators that Spark doesn't provide, all designed to handle heavily skewed keys."""
