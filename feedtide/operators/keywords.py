"""Filter and route posts by tracked keywords.

Matching is case-insensitive and requires word boundaries: no letter, mark, number or underscore
directly before or after the keyword. Punctuation and spaces inside a keyword match literally.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.batches import match_topics
from feedtide.functions.text import (
    normalize_keyword,
    build_keyword_pattern,
    split_words_and_separators,
    normalize_search_text,
    mark_word_boundaries,
)
from feedtide.operators.phrases import find_phrases, text_key
from feedtide.operators.sizes import collect_if_small
from feedtide.operators.skew import lookup_join

TRACKED_KEYWORDS = ("ukraine",)


def filter_by_keywords(
    posts: DataFrame, keywords: Sequence[str] = TRACKED_KEYWORDS
) -> DataFrame:
    """Keep posts whose ``text`` matches any keyword in a short list. Needs no shuffle and supports streaming."""
    pattern = F.concat_ws(
        "|",
        *(
            build_keyword_pattern(normalize_keyword(F.lit(keyword)))
            for keyword in keywords
        ),
    )
    return posts.filter(
        (pattern != "") & F.rlike(normalize_search_text("text"), pattern)
    )


class KeywordRouter:
    """Route posts from one feed to many subscriptions, given as ``(topic, keyword)`` rows.

    Subscriptions within the size limit are broadcast as an index and posts are routed map-side,
    without a shuffle, which also supports streaming. Larger subscription sets are joined with the
    distinct texts, which is batch-only.
    """

    def __init__(
        self, subscriptions: DataFrame, max_broadcast_keywords: int | None = None
    ):
        normalized = subscriptions.select(
            "topic", normalize_keyword("keyword").alias("keyword")
        )
        self.subscriptions = normalized.filter(F.col("keyword") != "")
        self._find_routes = _broadcast_search(
            self.subscriptions, max_broadcast_keywords
        )

    @property
    def routes_streams(self) -> bool:
        """Whether ``route`` supports streaming DataFrames."""
        return self._find_routes is not None

    def route(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and matching ``topic``, with that topic's matched ``keywords`` sorted."""
        if self._find_routes:
            return posts.select(
                "*",
                F.inline(
                    self._find_routes(
                        mark_word_boundaries(normalize_search_text("text"))
                    )
                ),
            )
        routes = _routes_by_join(posts.select("text").distinct(), self.subscriptions)
        return lookup_join(
            posts.withColumn("text_key", text_key("text")), routes, ["text_key"]
        ).drop("text_key")


def keyword_yield(posts: DataFrame, router: KeywordRouter) -> DataFrame:
    """Return the matched post count, exclusive match count and latest arrival time per subscription.

    A keyword with zero ``sole_posts`` can be removed from its topic without losing any posts.
    """
    matches = router.route(posts.select("text", "received_at")).select(
        "topic",
        F.explode("keywords").alias("keyword"),
        (F.size("keywords") == 1).alias("sole"),
        "received_at",
    )
    return (
        matches.unionByName(router.subscriptions, allowMissingColumns=True)
        .groupBy("topic", "keyword")
        .agg(
            F.count("sole").alias("posts"),
            F.count_if("sole").alias("sole_posts"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _broadcast_search(
    subscriptions: DataFrame, max_keywords: int
) -> Callable[[Column], Column] | None:
    """Build a UDF that maps boundary-marked text to routes, or return None if there are no keywords or too many."""
    entries = collect_if_small(
        subscriptions.withColumn("marked", mark_word_boundaries("keyword")),
        max_keywords,
    )
    if not entries:
        return None

    topics_by_keyword = defaultdict(set)
    automaton = Automaton()
    for topic, keyword, marked_keyword in entries:
        topics_by_keyword[keyword].add(topic)
        automaton.add_word(marked_keyword, keyword)
    automaton.make_automaton()
    broadcast_index = subscriptions.sparkSession.sparkContext.broadcast(
        (automaton, topics_by_keyword)
    )

    def find_routes(texts: pa.Array) -> pa.Array:
        return match_topics(texts, *broadcast_index.value)

    return F.arrow_udf(
        find_routes, "array<struct<topic: string, keywords: array<string>>>"
    )


def _routes_by_join(texts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    matches = find_phrases(
        texts.select(
            text_key("text").alias("text_key"),
            split_words_and_separators(normalize_search_text("text")).alias("pieces"),
        ),
        subscriptions.distinct().withColumn(
            "pieces", split_words_and_separators("keyword")
        ),
    )
    return matches.groupBy("text_key", "topic").agg(
        F.sort_array(F.collect_set("keyword")).alias("keywords")
    )
