"""Column expressions: every rule is a native Spark expression, never a Python UDF."""
