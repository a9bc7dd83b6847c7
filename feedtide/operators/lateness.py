"""Measure late-arriving posts and their impact on streaming counts. Input posts must have a valid event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.time import DAY, HOUR, MINUTE, floor_time, period_index
from feedtide.operators.ordered import with_preceding_max
from feedtide.operators.windows import SLIDING, Windows
from feedtide.storage.scratch import materialize

CANDIDATE_DELAYS = (1, 2, 5, 10, 20, 60)


def compute_delay_losses(
    posts: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAYS,
    trigger_period: int = MINUTE,
    windows: Windows = SLIDING,
) -> DataFrame:
    """For each candidate watermark delay, count the posts that would be included in all, some or none of their windows.

    Posts are grouped into micro-batches by ``received_at``. A post is dropped from windows already
    closed by the watermark, which is derived from the maximum event time of all earlier batches.
    """
    pane_counts = materialize(
        posts.groupBy(
            floor_time("received_at", trigger_period).alias("batch"),
            period_index("event_time", windows.slide).alias("pane"),
        )
        .agg(
            F.count("*").alias("posts"),
            F.unix_seconds(F.max("event_time")).alias("latest"),
        )
        .withColumn("block", period_index("batch", DAY))
    )
    # Only a batch's latest pane feeds the running max. It sorts last, so it only affects later batches.
    is_latest_pane = F.col("pane") == F.max("pane").over(
        Window.partitionBy("block", "batch")
    )
    pane_counts = pane_counts.withColumn(
        "shown", F.when(is_latest_pane, F.col("latest"))
    )
    pane_counts = with_preceding_max(
        pane_counts, "horizon", F.col("shown"), ["batch", "pane"]
    )

    def aggregate_losses(delay: int) -> Column:
        closed_windows = F.floor(
            (F.col("horizon") - delay * MINUTE) / windows.slide
        ) - F.col("pane")
        lost_windows = F.least(
            F.greatest(closed_windows, F.lit(0)), F.lit(windows.overlap)
        )
        return F.struct(
            F.lit(delay).alias("delay_minutes"),
            _count_posts_where(lost_windows == 0).alias("complete_posts"),
            _count_posts_where(lost_windows.between(1, windows.overlap - 1)).alias(
                "partly_lost_posts"
            ),
            _count_posts_where(lost_windows == windows.overlap).alias("lost_posts"),
            F.zeroifnull(F.sum(lost_windows * F.col("posts"))).alias("lost_windows"),
        )

    return pane_counts.agg(
        F.array(*map(aggregate_losses, delay_minutes)).alias("delays")
    ).select(F.inline("delays"))


def _count_posts_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("posts"))))


def delay_quantiles(posts: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute arrival delay statistics in milliseconds for each hour of arrival.

    The relative rank error is at most ``1 / accuracy``. Higher accuracy enlarges the sketch each task shuffles.
    """
    delay_ms = F.unix_millis("received_at") - F.col("created_at")
    hourly_stats = posts.groupBy(
        floor_time("received_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("num"),
        F.max(delay_ms).alias("max_ms"),
        F.count_if(delay_ms > 10 * MINUTE * 1000).alias("over_ten_minutes"),
        F.percentile_approx(delay_ms, [0.5, 0.95, 0.99], accuracy).alias("quantiles"),
    )
    quantile_names = ("p50_ms", "p95_ms", "p99_ms")
    return hourly_stats.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(quantile_names)}
    ).drop("quantiles")
