"""Text corpus preprocessing for language model training.

Each module implements one operator, and ``queries`` applies them to the tables in a data directory. Nothing
else in the library depends on this package.
"""
