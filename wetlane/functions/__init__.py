"""Column expression helpers. All use built-in Spark functions and take column names."""
