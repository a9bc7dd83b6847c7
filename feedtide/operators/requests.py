"""Batch evaluation of viewer requests, without a range join against posts or minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import (
    MAX_VALID_EPOCH_MILLIS,
    MINUTE,
    period_index,
    period_start,
)
from feedtide.operators.ordered import (
    with_preceding_max,
    with_preceding_sum,
    with_range_blocks,
)
from feedtide.operators.panels import DEFAULT_RANGE
from feedtide.operators.skew import lookup_join
from feedtide.operators.windows import SLIDING, Windows
from feedtide.storage.scratch import materialize

_MICROS = 1_000_000
_MAX_TIME_MICROS = (MAX_VALID_EPOCH_MILLIS + 1) * 1000
# Power-of-two span lengths in minutes, up to the longest that fits in the valid timestamp range.
_SPAN_LENGTHS = [
    2**level for level in range((_MAX_TIME_MICROS // (MINUTE * _MICROS)).bit_length())
]
_SPAN_KEY = ["length", "span_no"]
# Post arrivals have a null request_id, so they sort before requests with the same timestamp.
_REQUEST_ORDER = ["at", "request_id"]


def range_totals(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate the per-minute counts in each request's range into ``points``, ``total``, ``peak`` and ``last_num``.

    The range end defaults to the request time, and the start to one hour before the end. Counts are
    pre-aggregated over aligned power-of-two spans, as in a segment tree. Any range needs at most two
    spans of each length, so a year costs little more than an hour. Duplicate ranges are computed once.
    """
    end = F.unix_micros(F.coalesce("range_to", "requested_at"))
    start = F.coalesce(F.unix_micros("range_from"), end - DEFAULT_RANGE * _MICROS)
    ranges = requests.select(
        "request_id",
        F.ceil(_micros_to_minutes(start)).alias("first"),
        (F.floor(_micros_to_minutes(end)) + 1).alias("stop"),
    )
    range_stats = (
        lookup_join(
            _covering_spans(ranges.select("first", "stop").distinct()),
            _build_span_summaries(posts),
            _SPAN_KEY,
        )
        .groupBy("first", "stop")
        .agg(*_summary_aggregates())
    )
    return lookup_join(ranges, range_stats, ["first", "stop"], "left").select(
        "request_id",
        F.zeroifnull("points").alias("points"),
        F.zeroifnull("total").alias("total"),
        "peak",
        "last_num",
    )


def _micros_to_minutes(micros: Column) -> Column:
    return F.least(F.greatest(micros, F.lit(-1)), F.lit(_MAX_TIME_MICROS)) / (
        MINUTE * _MICROS
    )


def _explode_span_lengths() -> Column:
    return F.explode(F.lit(_SPAN_LENGTHS))


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("points").alias("points"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
        F.max("last_minute").alias("last_minute"),
        F.max_by("last_num", "last_minute").alias("last_num"),
    ]


def _build_span_summaries(posts: DataFrame) -> DataFrame:
    minute_stats = posts.groupBy(
        period_index("event_time", MINUTE).alias("last_minute")
    ).agg(
        F.lit(1).alias("points"),
        *(F.count("*").alias(name) for name in ("total", "peak", "last_num")),
    )
    return materialize(
        minute_stats.withColumn("length", _explode_span_lengths())
        .groupBy(
            "length", F.floor(F.col("last_minute") / F.col("length")).alias("span_no")
        )
        .agg(*_summary_aggregates())
    )


def _covering_spans(ranges: DataFrame) -> DataFrame:
    """Decompose each ``[first, stop)`` range into maximal aligned spans, at most two of each length."""
    start_span = F.ceil(F.col("first") / F.col("length"))
    stop_span = F.floor(F.col("stop") / F.col("length"))
    edge_spans = F.array(
        F.when(start_span % 2 == 1, start_span),
        F.when(stop_span % 2 == 1, stop_span - 1),
    )
    return (
        ranges.withColumn("length", _explode_span_lengths())
        .filter(start_span < stop_span)
        .withColumn("span_no", F.explode(edge_spans))
        .filter(F.col("span_no").isNotNull())
    )


def headlines_as_of(
    posts: DataFrame, requests: DataFrame, windows: Windows = SLIDING
) -> DataFrame:
    """Return the latest closed window as of each request, with its point-in-time and final counts.

    Requests and post arrivals are merged into one timeline, where a running maximum finds the window
    and a running sum gives its count. A request made before any post arrived is null except for its ID.
    """
    arrivals = posts.select(
        period_index("event_time", windows.slide).alias("pane"),
        F.col("received_at").alias("at"),
    )
    panes = materialize(
        arrivals.groupBy("pane").agg(
            F.min("at").alias("at"), F.count("*").alias("posts")
        )
    )
    request_windows = materialize(_with_latest_closed_window(requests, panes, windows))

    # Nearly all arrivals precede the first request for their pane and can be aggregated into one row per pane.
    window_panes = F.sequence(
        F.col("window_no") - windows.overlap, F.col("window_no") - 1
    )
    first_request_times = materialize(
        request_windows.groupBy("window_no")
        .agg(F.min("at").alias("at"))
        .withColumn("pane", F.explode(window_panes))
        .groupBy("pane")
        .agg(F.min("at").alias("first_asked"))
    )
    increments = (
        lookup_join(arrivals, first_request_times, ["pane"])
        .groupBy("pane", F.greatest("at", "first_asked").alias("at"))
        .agg(F.count("*").alias("posts"))
    )
    timeline = _explode_panes_to_windows(increments, windows).unionByName(
        request_windows, allowMissingColumns=True
    )
    as_of_counts = with_preceding_sum(
        with_range_blocks(timeline, ["window_no", *_REQUEST_ORDER]),
        "known_num",
        F.col("posts"),
        _REQUEST_ORDER,
        ["window_no"],
    ).filter(F.col("request_id").isNotNull())

    final_counts = (
        _explode_panes_to_windows(panes, windows)
        .groupBy("window_no")
        .agg(F.sum("posts").alias("final_num"))
    )
    has_window = F.col("window_no").isNotNull()
    return lookup_join(as_of_counts, final_counts, ["window_no"], "left").select(
        "request_id",
        period_start(F.col("window_no"), windows.slide).alias("window_end"),
        F.when(has_window, F.col("known_num")).alias("known_num"),
        F.when(has_window, F.zeroifnull("final_num")).alias("final_num"),
    )


def _with_latest_closed_window(
    requests: DataFrame, panes: DataFrame, windows: Windows
) -> DataFrame:
    """Add ``window_no``, the latest closed window's end in slides. The delay must be a multiple of the slide."""
    if windows.delay % windows.slide:
        raise ValueError(f"the delay must be a multiple of the slide: {windows}")
    timeline = panes.select("at", "pane").unionByName(
        requests.select(F.col("requested_at").alias("at"), "request_id"),
        allowMissingColumns=True,
    )
    return (
        with_preceding_max(
            with_range_blocks(timeline, _REQUEST_ORDER),
            "newest_pane",
            F.col("pane"),
            _REQUEST_ORDER,
        )
        .filter(F.col("request_id").isNotNull())
        .select(
            "request_id",
            "at",
            (F.col("newest_pane") - windows.delay // windows.slide).alias("window_no"),
        )
    )


def _explode_panes_to_windows(panes: DataFrame, windows: Windows) -> DataFrame:
    window_ends = F.sequence(F.col("pane") + 1, F.col("pane") + windows.overlap)
    return panes.withColumn("window_no", F.explode(window_ends)).drop("pane")
