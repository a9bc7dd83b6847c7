"""Output storage: directories, tables with idempotent writes, and databases."""
