"""Column expressions for row-level rules and conversions."""
