"""Column expressions based on Spark built-in functions. Arguments are SQL expressions."""
