"""Data quality checks that jobs run on their own results."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataQualityError(RuntimeError):
    """Raised when a job's results fail a data quality check."""


def require(condition: bool, message: str) -> None:
    """Raise ``DataQualityError`` if the condition is false."""
    if not condition:
        raise DataQualityError(message)


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few sample rows if ``violations`` is not empty."""
    examples = violations.take(3)
    require(not examples, f"{message}, for example {examples}")
