"""Event-time window counts with the same semantics in batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import (
    MINUTE,
    timestamp_literal,
    period_index,
    period_start,
    utc_date,
)
from feedtide.storage.scratch import MaterializedFrame


@dataclass(frozen=True)
class Windows:
    """Half-open windows aligned to the epoch. All durations are in seconds.

    A window of length ``size`` starts every ``slide``. It is closed, and its count is final, once
    its end is at or before the watermark: the maximum event time seen minus ``delay``.
    """

    size: int = 10 * MINUTE
    slide: int = MINUTE
    delay: int = 10 * MINUTE

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size or self.size % self.slide or self.delay < 0:
            raise ValueError(
                f"the size must be a multiple of the slide, and the delay not negative: {self}"
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide

    def holding(self, time_col: Column | str = "event_time") -> Column:
        """Return the ``window`` grouping column for the windows that contain ``time_col``."""
        return F.window(time_col, f"{self.size} seconds", f"{self.slide} seconds")

    def last_closed_end(self, as_of: int) -> int:
        """Return the end of the latest closed window, given the maximum event time ``as_of``."""
        return (as_of - self.delay) // self.slide * self.slide

    def watermarked(self, posts: DataFrame) -> DataFrame:
        """Apply an event-time watermark to a streaming DataFrame. Batch DataFrames are returned unchanged."""
        return (
            posts.withWatermark("event_time", f"{self.delay} seconds")
            if posts.isStreaming
            else posts
        )


SLIDING = Windows()
MINUTES = Windows(size=MINUTE, slide=MINUTE, delay=MINUTE)


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def window_counts(
    df: DataFrame, windows: Windows = SLIDING, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per event-time window and key, returning ``window_start``, ``window_end``, the keys and ``num``.

    If a ``weight`` column is present, it is summed instead. Batch input is pre-aggregated into one pane
    per slide, so only the partial counts are replicated across overlapping windows (Li et
    al., "No Pane, No Gain", 2005).
    """
    count_expr = F.sum("weight") if "weight" in df.columns else F.count("*")
    if df.isStreaming or windows.overlap == 1:
        return (
            df.groupBy(windows.holding(), *keys)
            .agg(count_expr.alias("num"))
            .select(*window_bounds(), *keys, "num")
        )

    pane = period_index("event_time", windows.slide).alias("pane")
    pane_counts = df.groupBy(pane, *keys).agg(count_expr.alias("num"))
    if keys:
        # Even a hot key now has only one row per slide. Unlike ``F.window``, ``explode`` preserves this
        # partitioning, so the replicated rows are not shuffled.
        pane_counts = pane_counts.repartition(*keys)
    first_pane = F.col("first_pane")
    return (
        pane_counts.withColumn(
            "first_pane",
            F.explode(F.sequence(F.col("pane") - (windows.overlap - 1), "pane")),
        )
        .groupBy("first_pane", *keys)
        .agg(F.sum("num").alias("num"))
        .select(
            period_start(first_pane, windows.slide).alias("window_start"),
            period_start(first_pane + windows.overlap, windows.slide).alias(
                "window_end"
            ),
            *keys,
            "num",
        )
    )


def latest_time(posts: DataFrame) -> int | None:
    """Return the maximum event time in epoch seconds, or None if there is none."""
    return posts.agg(F.unix_seconds(F.max("event_time"))).first()[0]


def is_closed(windows: Windows, as_of: int | None) -> Column:
    """Return a predicate for whether a row's window is closed, given the maximum event time ``as_of``."""
    if as_of is None:
        return F.lit(False)
    return F.col("window_end") <= timestamp_literal(windows.last_closed_end(as_of))


def filter_created_between(posts: DataFrame, start: int, end: int) -> DataFrame:
    """Return the posts created in ``[start, end)``.

    Filters on ``created_at`` for predicate pushdown and, in an archive, on ``event_date`` for partition pruning.
    """
    if "event_date" in posts.columns:
        posts = posts.filter(
            F.col("event_date").between(
                utc_date(timestamp_literal(start)), utc_date(timestamp_literal(end))
            )
        )
    return posts.filter(
        (F.col("created_at") >= start * 1000) & (F.col("created_at") < end * 1000)
    )


def latest_closed_window_counts(
    df: DataFrame,
    as_of: int | None,
    windows: Windows = SLIDING,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``window_counts`` for only the latest non-empty window that is closed at ``as_of``.

    Rows must have a valid ``created_at``. Only the latest closed window's time range is scanned, unless
    it is empty and earlier data has to be searched for the most recent row.
    """

    def count_window(end: int) -> DataFrame:
        bounds = [
            timestamp_literal(end - windows.size).alias("window_start"),
            timestamp_literal(end).alias("window_end"),
        ]
        return (
            filter_created_between(df, end - windows.size, end)
            .groupBy(*bounds, *keys)
            .agg(F.count("*").alias("num"))
        )

    latest_end = 0 if as_of is None else windows.last_closed_end(as_of)
    counts = MaterializedFrame(count_window(latest_end))
    last_time = (
        None if counts.count else latest_time(filter_created_between(df, 0, latest_end))
    )
    return (
        counts.rows
        if last_time is None
        else count_window(last_time // windows.slide * windows.slide + windows.size)
    )
