"""Time series analyses of post volume. Each pre-aggregates posts to one row per minute and key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.time import DAY, MINUTE, floor_time, period_index, period_start
from feedtide.operators.ordered import with_preceding_max
from feedtide.operators.panels import TOP_LIMIT
from feedtide.operators.trends import (
    country_counts,
    minute_counts,
    non_null_hashtag_uses,
)
from feedtide.operators.windows import SLIDING, Windows

ZOOM_STEPS = (1, 5, 15, 60, 1440)


def count_by_zoom_level(
    posts: DataFrame, step_minutes: Sequence[int] = ZOOM_STEPS
) -> DataFrame:
    """Count posts per step, bucket and ``country``. Rollup rows across all countries have a null country."""
    finest_bucket = floor_time("event_time", math.gcd(*step_minutes) * MINUTE).alias(
        "start"
    )
    buckets = [
        F.struct(
            F.lit(step).alias("step_minutes"),
            floor_time("start", step * MINUTE).alias("bucket_start"),
        )
        for step in step_minutes
    ]
    bucket_keys = ["step_minutes", "bucket_start"]
    return (
        posts.groupBy(finest_bucket, "country")
        .count()
        .select(F.inline(F.array(*buckets)), "country", "count")
        .groupingSets([[*bucket_keys, "country"], bucket_keys], *bucket_keys, "country")
        .agg(F.sum("count").alias("num"))
    )


def find_outages(posts: DataFrame) -> DataFrame:
    """Find gaps between minutes that have posts, with the counts immediately before and after each gap."""
    counts = minute_counts(posts).withColumn("block", period_index("window_start", DAY))
    with_previous = with_preceding_max(
        counts, "previous", F.struct("window_end", "num"), ["window_start"]
    )
    return with_previous.filter(
        F.col("previous.window_end") < F.col("window_start")
    ).select(
        F.col("previous.window_end").alias("gap_start"),
        F.col("window_start").alias("gap_end"),
        (
            period_index("window_start", MINUTE)
            - period_index("previous.window_end", MINUTE)
        ).alias("minutes"),
        F.col("previous.num").alias("num_before"),
        F.col("num").alias("num_after"),
    )


def score_spikes(posts: DataFrame, baseline_minutes: int = 30) -> DataFrame:
    """Compute each minute's z-score against a trailing baseline and find the hashtag with the largest increase.

    Empty minutes count as zero. ``z_score`` is null when the baseline has zero variance.
    """
    scaled_deviation = baseline_minutes * F.col("num") - F.col("before")
    # Scaling by baseline_minutes squared keeps the variance an integer, so zero variance is detected exactly.
    scaled_variance = baseline_minutes * F.col("squares_before") - _squared("before")
    scores = _with_baseline(posts, [], baseline_minutes).select(
        "minute",
        "num",
        (F.col("before") / baseline_minutes).alias("baseline_mean"),
        F.try_divide(scaled_deviation, F.sqrt(scaled_variance)).alias("z_score"),
    )
    top_hashtags = (
        _with_baseline(non_null_hashtag_uses(posts), ["hashtag"], baseline_minutes)
        .groupBy("minute")
        .agg(
            F.min(F.struct(-scaled_deviation, "hashtag"))["hashtag"].alias(
                "leading_hashtag"
            )
        )
    )
    return scores.join(top_hashtags, "minute", "left").select(
        period_start(F.col("minute"), MINUTE).alias("minute_start"),
        "num",
        "baseline_mean",
        "z_score",
        "leading_hashtag",
    )


def _squared(column: str) -> Column:
    decimal_col = F.col(column).cast("decimal(18,0)")
    return decimal_col * decimal_col


def _with_baseline(df: DataFrame, keys: list[str], baseline_minutes: int) -> DataFrame:
    """Count rows per minute and key, adding the sum and sum of squares of the preceding minutes' counts.

    The window is partitioned by day, so each day's last minutes are replicated into the next partition.
    """
    event_day = F.floor(F.col("minute") * MINUTE / DAY)
    last_affected_day = F.floor((F.col("minute") + baseline_minutes) * MINUTE / DAY)
    baseline_window = (
        Window.partitionBy(*keys, "day")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )
    return (
        df.groupBy(*keys, period_index("event_time", MINUTE).alias("minute"))
        .agg(F.count("*").alias("num"))
        .withColumn("day", F.explode(F.sequence(event_day, last_affected_day)))
        .withColumns(
            {
                "before": F.zeroifnull(F.sum("num").over(baseline_window)),
                "squares_before": F.zeroifnull(
                    F.sum(_squared("num")).over(baseline_window)
                ),
            }
        )
        .filter(F.col("day") == event_day)
    )


def previous_window_value(column: str, key: str, windows: Windows) -> Column:
    """Return ``column`` for the same key in the window that ends where this one starts, or null if absent."""
    window_spec = Window.partitionBy(key).orderBy(F.unix_seconds("window_start"))
    return F.max(column).over(window_spec.rangeBetween(-windows.size, -windows.size))


def country_rank_history(
    posts: DataFrame, limit: int = TOP_LIMIT, windows: Windows = SLIDING
) -> DataFrame:
    """Return the top countries per window, with their share of posts and their rank one window length earlier."""
    window_spec = Window.partitionBy("window_start")
    return (
        country_counts(posts, windows)
        .select(
            "window_start",
            F.row_number()
            .over(window_spec.orderBy(F.desc("num"), "country"))
            .cast("long")
            .alias("rank_no"),
            "country",
            "num",
            (F.col("num") / F.sum("num").over(window_spec)).alias("share"),
        )
        .withColumn(
            "previous_rank", previous_window_value("rank_no", "country", windows)
        )
        .filter(F.col("rank_no") <= limit)
    )
