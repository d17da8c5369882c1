"""Column expressions for timestamps, arithmetic and test statistics."""
