"""Dashboard panel queries over window counts. ``as_of`` represents the current time in epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import HOUR, MINUTE, floor_time, timestamp_literal
from feedtide.operators.ordered import rank_all, rank_top

DEFAULT_RANGE = HOUR
TOP_LIMIT = 20


def headline(totals: DataFrame, as_of: int | None) -> DataFrame:
    """Return the latest non-null count in a series as ``value``, with ``time`` and its window bounds."""
    latest = (
        totals.filter(F.col("num").isNotNull()).orderBy(F.desc("window_end")).limit(1)
    )
    return latest.select(
        timestamp_literal(as_of).alias("time"),
        "window_start",
        "window_end",
        F.col("num").alias("value"),
    )


def series(
    counts: DataFrame, range_from: int, range_to: int, step: int = MINUTE
) -> DataFrame:
    """Return ``time`` and ``value`` for each window that starts within the range, both ends inclusive."""
    counts_in_range = counts.filter(
        F.col("window_start").between(
            timestamp_literal(range_from), timestamp_literal(range_to)
        )
    )
    return counts_in_range.select(
        floor_time("window_start", step).alias("time"), F.col("num").alias("value")
    )


def top_labels(counts: DataFrame, label_col: str, limit: int = TOP_LIMIT) -> DataFrame:
    """Return the top counts of a single window as ``rank_no``, ``value`` (label) and ``metric`` (count)."""
    return rank_top(
        _select_value_and_metric(counts, label_col), ranking_order(), limit
    ).select("rank_no", "value", "metric")


def label_ranking(counts: DataFrame, label_col: str, as_of: int | None) -> DataFrame:
    """Rank all counts of a single window, returning ``time``, ``value`` (label), ``metric`` (count) and ``rank_no``."""
    ranked = rank_all(_select_value_and_metric(counts, label_col), ranking_order())
    return ranked.select(
        timestamp_literal(as_of).alias("time"), "value", "metric", "rank_no"
    )


def ranking_order(count_col: str = "metric", label_col: str = "value") -> list[Column]:
    """Return the ranking sort order: count descending, then label ascending with nulls last."""
    return [F.desc(count_col), F.asc_nulls_last(label_col)]


def _select_value_and_metric(counts: DataFrame, label_col: str) -> DataFrame:
    return counts.select(F.col(label_col).alias("value"), F.col("num").alias("metric"))
