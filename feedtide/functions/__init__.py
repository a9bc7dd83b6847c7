"""Column expressions for timestamps, text and JSON."""
