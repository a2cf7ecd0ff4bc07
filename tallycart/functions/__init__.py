"""Column expressions for text parsing, money and wall-clock time, using Spark's built-in functions."""
