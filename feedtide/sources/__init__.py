"""Data sources: input tables, topics, payload schemas and batch replay."""
