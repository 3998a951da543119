"""Column expression helpers. All take column names and use only built-in Spark functions."""
