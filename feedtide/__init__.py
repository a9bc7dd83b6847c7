"""Batch and streaming trend analytics for social media posts, built on Spark."""

__version__ = "0.1.0"
