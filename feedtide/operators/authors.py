"""Author profiles and country history derived from posts. Posts without an author or event time are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.time import HOUR, period_index

# An author's latest profile is the maximum by these columns, compared in order with nulls lowest.
_RECENCY_ORDER = ("created_at", "received_at", "followers", "screen_name", "location")


def build_country_history(posts: DataFrame) -> DataFrame:
    """Build each author's ``country`` history as ``valid_from``/``valid_to`` intervals with post counts.

    Ties within a second resolve to the minimum country. Runs of the same country are computed per hour. Only
    an hour's first and last run can cross an hour boundary, so only those share a per-author window partition.
    """
    hourly_window = Window.partitionBy("author_id", "hour").orderBy("valid_from")
    country_changed = ~F.lag("country").over(hourly_window).eqNullSafe(F.col("country"))
    runs = (
        posts.dropna(subset=["author_id", "event_time"])
        .groupBy("author_id", F.col("event_time").alias("valid_from"))
        .agg(F.min("country").alias("country"), F.count("*").alias("num"))
        .withColumn("hour", period_index("valid_from", HOUR))
        .withColumn("moved_at", F.when(country_changed, F.col("valid_from")))
        .withColumn("valid_from", F.max("moved_at").over(hourly_window))
        .groupBy("author_id", "hour", "valid_from", "country")
        .agg(F.sum("num").alias("num"))
        .withColumns(
            {
                "previous": F.lag("valid_from").over(hourly_window),
                "next": F.lead("valid_from").over(hourly_window),
            }
        )
    )

    is_inner_run = F.col("previous").isNotNull() & F.col("next").isNotNull()
    cross_hour_window = Window.partitionBy("author_id", "inner_run").orderBy(
        "valid_from"
    )
    is_continuation = F.col("previous").isNull() & F.lag("country").over(
        cross_hour_window
    ).eqNullSafe(F.col("country"))
    return (
        runs.withColumn("inner_run", F.when(is_inner_run, F.col("valid_from")))
        .withColumns(
            {
                "moved_at": F.when(~is_continuation, F.col("valid_from")),
                "valid_to": F.coalesce(
                    "next", F.lead("valid_from").over(cross_hour_window)
                ),
            }
        )
        .withColumn("stay", F.max("moved_at").over(cross_hour_window))
        .groupBy("author_id", "inner_run", "stay", "country")
        .agg(
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("num").alias("num"),
        )
        .select(
            "author_id", "country", F.col("stay").alias("valid_from"), "valid_to", "num"
        )
    )


def extract_profiles(posts: DataFrame) -> DataFrame:
    """Extract the author profile from each post, in the schema that ``get_latest_profiles`` expects."""
    return posts.dropna(subset=["author_id", "event_time"]).select(
        "author_id",
        "created_at",
        "received_at",
        F.col("author.FollowersCount").alias("followers"),
        F.col("author.ScreenName").alias("screen_name"),
        "location",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.lit(1).cast("long").alias("num"),
    )


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per author with the latest profile, first and last post times, and post count.

    The output schema matches the input, so it can be re-aggregated with later profiles in any
    order. If present, ``country`` is taken from the latest profile.
    """
    profile_columns = (
        [*_RECENCY_ORDER, "country"]
        if "country" in profiles.columns
        else _RECENCY_ORDER
    )
    return (
        profiles.groupBy("author_id")
        .agg(
            F.max(F.struct(*profile_columns)).alias("newest"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("num").alias("num"),
        )
        .select("author_id", "newest.*", "first_time", "last_time", "num")
    )
