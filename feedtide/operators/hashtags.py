"""Hashtag analyses beyond basic counts.

Input posts need ``hashtags`` and, depending on the analysis, ``event_time``, ``country`` or
``author_id``. Hashtags are compared exactly, and every use is counted unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.text import normalize_spelling, extract_url_host
from feedtide.functions.time import HOUR, floor_time, period_index, period_start
from feedtide.operators.countries import UNKNOWN
from feedtide.operators.ordered import rank_top
from feedtide.operators.panels import TOP_LIMIT
from feedtide.operators.series import previous_window_value
from feedtide.operators.skew import lookup_join
from feedtide.operators.trends import hashtag_uses, non_null_hashtag_uses
from feedtide.operators.windows import SLIDING, Windows, window_counts
from feedtide.storage.scratch import MaterializedFrame


def counts_by_country(posts: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Count uses per window, ``country`` and ``hashtag``."""
    return window_counts(hashtag_uses(posts), windows, ["country", "hashtag"])


def net_counts(
    posts: DataFrame, deletion_notices: DataFrame, windows: Windows = SLIDING
) -> DataFrame:
    """Count uses, distinct posts, non-deleted posts and non-deleted non-retweets per window and hashtag.

    Duplicates of a post can have different event times. In each pane (slide interval) where it appears, a post
    counts only towards windows that exclude its previous pane, which reduces distinct counts to sums.
    """
    deleted_ids = (
        deletion_notices.select("post_id").distinct().withColumn("deleted", F.lit(True))
    )
    tagged_posts = posts.filter(F.size("hashtags") > 0).select(
        "post_id", "event_time", "retweet", "hashtags"
    )
    pane = F.col("pane")
    preceding_panes = (
        Window.partitionBy("post_id", "hashtag")
        .orderBy(pane)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_new_windows(condition: Column) -> Column:
        panes_since_previous = pane - F.max(F.when(condition, pane)).over(
            preceding_panes
        )
        return F.when(condition, F.least(panes_since_previous, F.lit(windows.overlap)))

    has_id = F.col("post_id").isNotNull()
    is_live = has_id & F.col("deleted").isNull()
    metric_filters = {
        "distinct_posts": has_id,
        "live_posts": is_live,
        "original_posts": is_live & F.col("original"),
    }
    return (
        hashtag_uses(lookup_join(tagged_posts, deleted_ids, ["post_id"], "left"))
        .groupBy(
            "post_id",
            "deleted",
            "hashtag",
            period_index("event_time", windows.slide).alias("pane"),
        )
        .agg(
            F.count("*").alias("num"),
            F.bool_or(~F.col("retweet").eqNullSafe(True)).alias("original"),
        )
        .withColumns(
            {
                metric: count_new_windows(condition)
                for metric, condition in metric_filters.items()
            }
        )
        .groupBy("hashtag", pane, *metric_filters)
        .agg(F.sum("num").alias("num"), F.count("*").alias("posts"))
        .repartition("hashtag")
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(windows.overlap - 1))))
        .groupBy(
            period_start(pane - F.col("back"), windows.slide).alias("window_start"),
            "hashtag",
        )
        .agg(
            F.sum("num").alias("num"),
            *(
                F.sum(
                    F.when(F.col("back") < F.col(metric), F.col("posts")).otherwise(0)
                ).alias(metric)
                for metric in metric_filters
            ),
        )
    )


def find_rising_hashtags(
    posts: DataFrame, limit: int = TOP_LIMIT, windows: Windows = SLIDING
) -> DataFrame:
    """Return the fastest-growing hashtags in each window, relative to the previous window.

    Add-one smoothing of both counts prevents infinite growth on a hashtag's first use.
    """
    rising = (
        window_counts(non_null_hashtag_uses(posts), windows, ["hashtag"])
        .withColumn(
            "previous_num",
            F.zeroifnull(previous_window_value("num", "hashtag", windows)),
        )
        .filter(F.col("num") > F.col("previous_num"))
        .withColumn("growth", (F.col("num") + 1) / (F.col("previous_num") + 1))
    )
    ranked = rank_top(
        rising, [F.desc("growth"), F.desc("num"), "hashtag"], limit, ["window_start"]
    )
    return ranked.select(
        "window_start", "rank_no", "hashtag", "num", "previous_num", "growth"
    )


def find_distinctive_hashtags(
    posts: DataFrame, min_uses: int = 3, limit: int = TOP_LIMIT
) -> DataFrame:
    """Return each country's top hashtags by lift: their share of its uses divided by their share of all uses."""
    counts = MaterializedFrame(
        non_null_hashtag_uses(posts)
        .groupBy("country", "hashtag")
        .agg(F.count("*").alias("num")),
        all_uses=F.zeroifnull(F.sum("num")),
    )
    candidates = counts.rows.withColumn(
        "hashtag_uses", F.sum("num").over(Window.partitionBy("hashtag"))
    )
    # Within a country, lift is proportional to this fraction. A decimal scale of 25 avoids ties from rounding.
    fraction = F.col("num").cast("decimal(13,0)") / F.col("hashtag_uses").cast(
        "decimal(24,0)"
    )
    ranked = rank_top(
        candidates.filter(F.col("num") >= min_uses),
        [fraction.desc(), F.desc("num"), "hashtag"],
        limit,
        ["country"],
    )
    country_uses = counts.rows.groupBy("country").agg(
        F.sum("num").cast("double").alias("country_uses")
    )
    lift = (
        F.col("num")
        * float(counts.figures["all_uses"])
        / (F.col("country_uses") * F.col("hashtag_uses"))
    )
    return ranked.join(country_uses, "country").select(
        "country", "rank_no", "hashtag", "num", lift.alias("lift")
    )


def spellings(posts: DataFrame) -> DataFrame:
    """Group hashtags that differ only in case, width or Unicode form, and report the most frequent spelling."""
    return (
        non_null_hashtag_uses(posts)
        .groupBy("hashtag")
        .count()
        .withColumn("folded", normalize_spelling("hashtag"))
        .groupBy("folded")
        .agg(
            F.sum("count").alias("num"),
            F.count("*").alias("spellings"),
            F.min(F.struct(-F.col("count"), "hashtag"))["hashtag"].alias(
                "top_spelling"
            ),
            F.max("count").alias("top_num"),
        )
    )


def compute_country_spread(posts: DataFrame) -> DataFrame:
    """Compute first-seen time, lag behind the first country and arrival order per hashtag and known country."""
    arrival_window = Window.partitionBy("hashtag").orderBy("first_time", "country")
    first_seen_seconds = F.unix_seconds("first_time")
    return (
        non_null_hashtag_uses(posts.filter(F.col("country") != UNKNOWN))
        .groupBy("hashtag", "country")
        .agg(F.count("*").alias("num"), F.min("event_time").alias("first_time"))
        .withColumns(
            {
                "lag_seconds": first_seen_seconds
                - F.min(first_seen_seconds).over(arrival_window),
                "reach_order": F.row_number().over(arrival_window).cast("long"),
            }
        )
    )


def author_concentration(posts: DataFrame) -> DataFrame:
    """Compute the author count, top author's share and retweet share per hour and hashtag."""
    return (
        non_null_hashtag_uses(posts.filter(F.col("author_id").isNotNull()))
        .groupBy(
            floor_time("event_time", HOUR).alias("hour_start"), "hashtag", "author_id"
        )
        .agg(F.count("*").alias("uses"), F.count_if("retweet").alias("retweets"))
        .groupBy("hour_start", "hashtag")
        .agg(
            F.sum("uses").alias("num"),
            F.count("*").alias("authors"),
            F.min(F.struct(-F.col("uses"), "author_id"))["author_id"].alias(
                "top_author_id"
            ),
            (F.max("uses") / F.sum("uses")).alias("top_share"),
            (F.sum("retweets") / F.sum("uses")).alias("retweet_share"),
        )
    )


def entity_counts(posts: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Compute windowed counts, as for hashtags, of mentions, URL hosts, media types and symbols in one pass."""
    entity_arrays = {
        "mention": F.col("user_mention_entities.Id").cast("array<string>"),
        "host": F.col("url_entities.ExpandedURL"),
        "media": F.col("media_entities.Type"),
        "symbol": F.col("symbol_entities"),
    }
    entity = F.when(
        F.col("entity_kind") == "host", extract_url_host(F.col("element"))
    ).otherwise(F.col("element"))
    entity_uses = (
        posts.select(
            "event_time",
            *(elements.alias(kind) for kind, elements in entity_arrays.items()),
        )
        .unpivot("event_time", list(entity_arrays), "entity_kind", "elements")
        .withColumn("element", F.explode("elements"))
        .select("event_time", "entity_kind", entity.alias("entity"))
        .filter(F.col("entity") != "")
    )
    return window_counts(entity_uses, windows, ["entity_kind", "entity"]).drop(
        "window_end"
    )
