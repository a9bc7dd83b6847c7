"""Match retweets to their source posts. A retweet identifies its source only by handle and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import period_index, period_start
from feedtide.operators.windows import SLIDING, Windows
from feedtide.storage.scratch import materialize

_RETWEET_PATTERN = r"(?s)\ART @([^:]++): (.*)"


def _message_key(handle: Column, body: Column) -> Column:
    """Hash a handle and body into a compact join key to avoid shuffling the full text."""
    return F.unhex(
        F.sha2(F.concat(F.length(handle).cast("string"), F.lit(":"), handle, body), 256)
    )


def trace_retweets(posts: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Return the ``source_id``, reach and peak window for each retweeted ``handle`` and ``body``.

    The source is that author's earliest post matching the body, with or without a leading reply mention.
    Expects posts with an event time. Posts with a null ID are ignored, and redeliveries do not affect the result.
    """
    posts = posts.filter(F.col("post_id").isNotNull())
    handle, body = (
        F.regexp_extract("text", _RETWEET_PATTERN, group) for group in (1, 2)
    )
    retweets = materialize(
        posts.filter(F.col("retweet") & F.col("text").rlike(_RETWEET_PATTERN))
        .select(
            handle.alias("handle"),
            body.alias("body"),
            "post_id",
            "author_id",
            "event_time",
        )
        .withColumn("message", _message_key(F.col("handle"), F.col("body")))
    )
    messages = retweets.groupBy("message", "handle", "body").agg(
        F.min("event_time").alias("first_time")
    )
    reach = retweets.groupBy("message").agg(
        F.count_distinct("post_id").alias("retweets"),
        F.count_distinct("author_id").alias("authors"),
    )
    return (
        messages.join(reach, "message")
        .join(_find_peak_windows(retweets, windows), "message")
        .join(_find_source_posts(posts), "message", "left")
        .select(
            "handle",
            "body",
            "source_id",
            "retweets",
            "authors",
            "first_time",
            "peak_num",
            "peak_start",
        )
    )


def _find_peak_windows(retweets: DataFrame, windows: Windows) -> DataFrame:
    """Find the window with the most distinct retweets of each message, breaking ties by earliest start."""
    panes = F.collect_set(period_index("event_time", windows.slide))
    first_panes = F.flatten(
        F.transform(
            "panes", lambda pane: F.sequence(pane - (windows.overlap - 1), pane)
        )
    )
    earliest_peak = F.min(F.struct(-F.col("count"), "first_pane"))["first_pane"]
    return (
        retweets.groupBy("message", "post_id")
        .agg(panes.alias("panes"))
        .select("message", F.explode(F.array_distinct(first_panes)).alias("first_pane"))
        .groupBy("message", "first_pane")
        .count()
        .groupBy("message")
        .agg(
            F.max("count").alias("peak_num"),
            period_start(earliest_peak, windows.slide).alias("peak_start"),
        )
    )


def _find_source_posts(posts: DataFrame) -> DataFrame:
    text = F.col("text")
    mention = F.concat(F.lit("@"), "in_reply_to_screen_name", F.lit(" "))
    candidate_bodies = F.array(
        text, F.when(text.startswith(mention), F.substr(text, F.length(mention) + 1))
    )
    return (
        posts.filter(~F.col("retweet").eqNullSafe(True))
        .select(
            "post_id",
            F.col("author.ScreenName").alias("handle"),
            F.explode(candidate_bodies).alias("body"),
        )
        .dropna()
        .groupBy(_message_key(F.col("handle"), F.col("body")).alias("message"))
        .agg(F.min("post_id").alias("source_id"))
    )
