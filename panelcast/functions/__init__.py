"""Column expression builders. All use Spark's built-in functions rather than Python UDFs."""
