"""Column expressions for monetary amounts, timestamps and JSON, using only Spark's built-in functions."""
