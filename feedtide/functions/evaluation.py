"""Helpers that avoid evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator for use in ``select`` or ``withColumn``.

    Catalyst inlines a regular column's expression into every filter on that column. Generators
    are not inlined, and filters on other columns can still be pushed down to the scan.
    """
    return F.explode(F.array(value))
