"""The five count aggregations used by the dashboard. Each accepts batch or streaming posts.

Posts must have ``event_time`` and, where an aggregation needs them, ``hashtags`` and ``country``. All
posts are counted, including retweets and duplicates, and hashtags are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import MINUTE, period_index
from feedtide.operators.countries import TRACKED_COUNTRY
from feedtide.operators.windows import MINUTES, SLIDING, Windows, window_counts


def hashtag_uses(posts: DataFrame) -> DataFrame:
    """Explode ``hashtags`` into one ``hashtag`` row per element, keeping null elements.

    With a plain ``explode``, the optimizer would infer a filter and push it below a stream's
    watermark, so posts without hashtags would no longer advance the watermark.
    """
    exploded = posts.select(
        "*", F.posexplode_outer("hashtags").alias("_position", "hashtag")
    )
    return exploded.filter(F.col("_position").isNotNull()).drop("_position")


def non_null_hashtag_uses(posts: DataFrame) -> DataFrame:
    """Explode ``hashtags`` like ``hashtag_uses``, but drop null elements."""
    return posts.withColumn("hashtag", F.explode_outer("hashtags")).filter(
        F.col("hashtag").isNotNull()
    )


def post_counts(posts: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Count posts per window."""
    return window_counts(windows.watermarked(posts), windows)


def minute_counts(posts: DataFrame) -> DataFrame:
    """Count posts per minute. Minutes without posts are omitted."""
    return post_counts(posts, MINUTES)


def hashtag_counts(posts: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Count occurrences per window and ``hashtag``. A hashtag used twice in a post counts twice."""
    return window_counts(hashtag_uses(windows.watermarked(posts)), windows, ["hashtag"])


def country_counts(posts: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Count posts per window and ``country``, including posts whose country is unknown."""
    return window_counts(windows.watermarked(posts), windows, ["country"])


def country_hashtag_counts(
    posts: DataFrame, country: str = TRACKED_COUNTRY, windows: Windows = SLIDING
) -> DataFrame:
    """Compute ``hashtag_counts`` for authors in one country. In streaming, only their posts advance the watermark."""
    return hashtag_counts(posts.filter(F.col("country") == country), windows)


@dataclass(frozen=True)
class ResultTable:
    """The output table name and columns for one aggregation. Dashboards depend on both."""

    name: str
    # The grouping key column, and that column's name in the stored table.
    key: str | None = None
    label: str | None = None

    def stored_form(self, counts: DataFrame) -> DataFrame:
        """Convert window counts to the stored table's schema."""
        if self.key is None:
            return counts.select("num", "window_start", "window_end")
        return counts.select(
            "num",
            F.col("window_start").alias("start"),
            F.col("window_end").alias("end"),
            F.col("window_start").alias("min_start"),
            F.col(self.key).alias(self.label),
        )

    def count_form(self, stored_df: DataFrame) -> DataFrame:
        """Convert stored rows back to window counts, reversing ``stored_form``."""
        if self.key is None:
            return stored_df.select("window_start", "window_end", "num")
        return stored_df.select("start", "end", self.label, "num").toDF(
            "window_start", "window_end", self.key, "num"
        )

    def common_form(self, counts: DataFrame) -> DataFrame:
        """Convert counts to the common schema: ``result_table``, window bounds, ``label`` and ``num``."""
        label = F.col(self.key) if self.key else F.lit(None).cast("string")
        return counts.select(
            F.lit(self.name).alias("result_table"),
            "window_start",
            "window_end",
            label.alias("label"),
            "num",
        )


TOTALS = ResultTable("total_tweet_count")
PER_MINUTE = ResultTable("tweet_counts_per_minute")
HASHTAGS = ResultTable("hashtag_counts", "hashtag", "hashtag")
COUNTRIES = ResultTable("nationality_counts", "country", "nationality")
COUNTRY_HASHTAGS = ResultTable("ukrainian_hashtag_counts", "hashtag", "hashtag")
RESULT_TABLES = (TOTALS, PER_MINUTE, HASHTAGS, COUNTRIES, COUNTRY_HASHTAGS)


def pre_aggregate(
    posts: DataFrame, country: str = TRACKED_COUNTRY, windows: Windows = SLIDING
) -> DataFrame:
    """Pre-aggregate country-tagged posts in one pass into weighted rows that feed all five aggregations.

    Each minute has one row per country for post counts, with null ``hashtags``, and rows for each
    hashtag's occurrences, which keep the country only if it is the tracked one. ``event_time`` is the
    maximum in each group, so a row closes the same windows as its source posts would.
    """
    placeholder_and_hashtags = F.concat(
        F.array(F.lit(None).cast("string")), F.coalesce("hashtags", F.array())
    )
    is_hashtag_row = F.col("position") > 0
    return (
        posts.filter(F.col("event_time").isNotNull())
        .select(
            "event_time",
            "country",
            F.posexplode(placeholder_and_hashtags).alias("position", "hashtag"),
        )
        .groupBy(
            period_index("event_time", math.gcd(windows.slide, MINUTE)),
            F.when(
                ~is_hashtag_row | (F.col("country") == country), F.col("country")
            ).alias("country"),
            is_hashtag_row.alias("is_use"),
            "hashtag",
        )
        .agg(F.max("event_time").alias("event_time"), F.count("*").alias("weight"))
        .select(
            "event_time",
            "country",
            F.when(F.col("is_use"), F.array("hashtag")).alias("hashtags"),
            "weight",
        )
    )


def trend_counts(
    pre_aggregated: DataFrame,
    country: str = TRACKED_COUNTRY,
    windows: Windows = SLIDING,
) -> dict[ResultTable, DataFrame]:
    """Compute all five aggregations from the output of ``pre_aggregate`` for the same country and windows."""
    posts = pre_aggregated.filter(F.col("hashtags").isNull())
    return {
        TOTALS: post_counts(posts, windows),
        PER_MINUTE: minute_counts(posts),
        HASHTAGS: hashtag_counts(pre_aggregated, windows),
        COUNTRIES: country_counts(posts, windows),
        COUNTRY_HASHTAGS: country_hashtag_counts(pre_aggregated, country, windows),
    }


def union_counts(counts: dict[ResultTable, DataFrame]) -> DataFrame:
    """Union several aggregations into one DataFrame with the common schema."""
    combined_df, *remaining_dfs = (
        table.common_form(df) for table, df in counts.items()
    )
    for other_df in remaining_dfs:
        combined_df = combined_df.union(other_df)
    return combined_df
