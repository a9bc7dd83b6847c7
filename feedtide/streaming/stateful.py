"""Stateful streaming operators beyond the five trend counts. Each uses a watermark to bound its state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import HOUR, MINUTE, period_index
from feedtide.operators.countries import TRACKED_COUNTRY, UNKNOWN, CountryTagger
from feedtide.operators.sketches import SKETCH_PRECISION
from feedtide.operators.trends import (
    ResultTable,
    pre_aggregate,
    non_null_hashtag_uses,
    trend_counts,
)
from feedtide.operators.windows import SLIDING, Windows, window_bounds
from feedtide.streaming.group import StreamGroup

READER_QUERY_NAME = "condense_topic"

# Merge each hashtag's sessions within a partition before shuffling by hashtag.
SESSION_WINDOW_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def tag_stream(
    group: StreamGroup, posts: DataFrame, tagger: CountryTagger
) -> DataFrame:
    """Tag a stream with countries through the group's relay.

    Each micro-batch decides whether to broadcast or join the gazetteer. The query plans and their checkpointed
    state therefore do not depend on its size, and the gazetteer may change between runs.
    """
    return group.relay(
        "country_tagging", posts, tagger.tag, cache=not tagger.tags_streams
    )


def pre_aggregated_counts(
    group: StreamGroup,
    posts: DataFrame,
    tagger: CountryTagger | None = None,
    country: str = TRACKED_COUNTRY,
    windows: Windows = SLIDING,
) -> dict[ResultTable, DataFrame]:
    """Return the five trend counts, tagging and pre-aggregating each micro-batch once in the group's relay.

    Only the pre-aggregated rows are expanded into overlapping windows. Country counts require a tagger and
    ``location``, and hashtag counts require ``hashtags``.
    """

    def tag_and_aggregate(batch_df: DataFrame) -> DataFrame:
        tagged = (
            tagger.tag(batch_df)
            if tagger
            else batch_df.withColumn("country", F.lit(UNKNOWN))
        )
        return pre_aggregate(tagged, country, windows)

    if "hashtags" not in posts.columns:
        posts = posts.withColumn("hashtags", F.lit(None).cast("array<string>"))
    partials = group.relay(
        READER_QUERY_NAME,
        posts,
        tag_and_aggregate,
        cache=bool(tagger) and not tagger.tags_streams,
    )
    return trend_counts(partials, country, windows)


def distinct_post_counts(posts: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Count posts per window, deduplicating by id and event time. Each row with a null id counts separately.

    Duplicates are grouped rather than dropped because map-side aggregation combines any number of them before
    the shuffle. Each window evicts its ids when it closes, so a late post still counts in its open windows.
    """
    posts_in_group = F.when(F.col("post_id").isNull(), F.col("count")).otherwise(1)
    return (
        windows.watermarked(posts)
        .groupBy(windows.holding(), "post_id", F.unix_seconds("event_time"))
        .count()
        .groupBy("window")
        .agg(F.sum(posts_in_group).alias("num"))
        .select(*window_bounds(), "num")
    )


def window_authors(
    group: StreamGroup,
    posts: DataFrame,
    tagger: CountryTagger,
    windows: Windows = SLIDING,
) -> DataFrame:
    """Count posts and estimate distinct ``authors`` per window and ``country``.

    The group's relay builds HLL sketches of each micro-batch's authors per slide, and every open window keeps the
    union of its sketches. A late post therefore still counts in its open windows.
    """

    def build_author_sketches(batch_df: DataFrame) -> DataFrame:
        return (
            tagger.tag(batch_df)
            .groupBy(
                period_index("event_time", windows.slide).alias("slide"), "country"
            )
            .agg(
                F.max("event_time").alias("event_time"),
                F.count("*").alias("num"),
                F.hll_sketch_agg("author_id", SKETCH_PRECISION).alias("summary"),
            )
        )

    return (
        windows.watermarked(
            group.relay(
                "author_summaries",
                posts,
                build_author_sketches,
                cache=not tagger.tags_streams,
            )
        )
        .groupBy(windows.holding(), "country")
        .agg(
            F.sum("num").alias("num"),
            F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("authors"),
        )
        .select(*window_bounds(), "country", "num", "authors")
    )


def sessionize_hashtags(
    posts: DataFrame, gap: int = 10 * MINUTE, delay: int = 10 * MINUTE
) -> DataFrame:
    """Group hashtag uses into sessions that end after ``gap`` idle seconds. Run with ``SESSION_WINDOW_SETTINGS``."""
    return (
        non_null_hashtag_uses(posts.withWatermark("event_time", f"{delay} seconds"))
        .groupBy(
            "hashtag", F.session_window("event_time", f"{gap} seconds").alias("episode")
        )
        .count()
        .select("hashtag", "episode.start", "episode.end", "count")
        .toDF("hashtag", "episode_start", "episode_end", "num")
    )


def match_deletes(
    posts: DataFrame,
    notices: DataFrame,
    before: int = 10 * MINUTE,
    after: int = HOUR,
    delay: int = 10 * MINUTE,
    num_shards: int = 8,
) -> DataFrame:
    """Join posts to their delete notices received from ``before`` seconds earlier to ``after`` seconds later.

    Posts have a ``position`` that distinguishes duplicates. It salts the join key to spread rows with the same id
    over ``num_shards`` shards, and notices are replicated to each. ``num_shards`` must not change between runs.
    """
    watermark = f"{delay} seconds"
    salted_posts = posts.select(
        "post_id",
        "author_id",
        F.col("received_at").alias("post_received_at"),
        F.pmod(F.hash("position"), F.lit(num_shards)).alias("shard"),
    ).withWatermark("post_received_at", watermark)
    replicated_notices = notices.select(
        F.col("post_id").alias("deleted_id"),
        F.col("received_at").alias("notice_received_at"),
        F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias("notice_shard"),
    ).withWatermark("notice_received_at", watermark)
    in_time_range = F.col("notice_received_at").between(
        F.col("post_received_at") - F.expr(f"interval {before} seconds"),
        F.col("post_received_at") + F.expr(f"interval {after} seconds"),
    )
    keys_match = (F.col("post_id") == F.col("deleted_id")) & (
        F.col("shard") == F.col("notice_shard")
    )
    lag = (
        F.unix_micros("notice_received_at") - F.unix_micros("post_received_at")
    ) / 1e6
    return salted_posts.join(replicated_notices, keys_match & in_time_range).select(
        "post_id",
        "author_id",
        "post_received_at",
        "notice_received_at",
        lag.alias("lag_seconds"),
    )
