"""Column expressions built only from Spark built-in functions, so no Python runs on the executors."""
