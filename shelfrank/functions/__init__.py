"""Column expressions, plus small Arrow helpers for operations that have no Spark built-in."""
