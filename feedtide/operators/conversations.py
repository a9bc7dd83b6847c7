"""Reply and mention graph operators. Duplicate posts add no extra replies, edges or contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.countries import UNKNOWN, CountryTagger
from feedtide.operators.graph import find_roots, page_rank, propagate_labels
from feedtide.operators.skew import lookup_join
from feedtide.storage.scratch import materialize


def build_threads(posts: DataFrame) -> DataFrame:
    """Return each distinct post with its thread root, depth and thread size.

    A reply starts a new thread if its parent is missing or the parent's id is not lower than its own.
    """
    nodes = materialize(
        posts.filter(F.col("post_id").isNotNull())
        .groupBy(F.col("post_id").alias("node"))
        .agg(F.min("in_reply_to_status_id").alias("parent"))
    )
    replies = nodes.filter(F.col("parent") < F.col("node"))
    existing_ids = nodes.select(F.col("node").alias("parent"))
    reply_roots = find_roots(
        lookup_join(replies, existing_ids, ["parent"], "left_semi")
    )
    thread_sizes = reply_roots.groupBy("root").agg(
        (F.count("*") + 1).alias("thread_size")
    )
    posts_with_roots = nodes.join(reply_roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return lookup_join(posts_with_roots, thread_sizes, ["root"], "left").select(
        F.col("node").alias("post_id"),
        F.col("root").alias("root_id"),
        F.zeroifnull("depth").alias("depth"),
        F.coalesce("thread_size", F.lit(1)).alias("thread_size"),
    )


def rank_accounts(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every author and mentioned account. Replies and retweets also mention their target."""
    mentions = materialize(_mention_edges(posts).distinct())
    edges = mentions.filter(F.col("source") != F.col("target"))
    extra_nodes = mentions.select(F.coalesce("source", "target").alias("node")).dropna()
    return page_rank(extra_nodes, edges, iterations).toDF(
        "account_id", "mentioned_by", "score"
    )


def infer_countries_from_contacts(posts: DataFrame, tagger: CountryTagger) -> DataFrame:
    """Return each author's most frequent known country, falling back to label propagation through contacts.

    Two authors are contacts if either mentions the other. ``round_no`` is the distance to an author
    with a known country, or null if no such author is reachable.
    """
    country_sort_key = F.when(
        F.col("country") != UNKNOWN, F.struct(-F.col("count"), "country")
    )
    authors = materialize(
        tagger.tag(posts.filter(F.col("author_id").isNotNull()))
        .groupBy(F.col("author_id").alias("node"), "country")
        .count()
        .groupBy("node")
        .agg(F.min(country_sort_key)["country"].alias("label"))
    )
    mentions = _mention_edges(posts).filter(F.col("source") != F.col("target"))
    bidirectional_edges = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    unlabelled_authors = authors.filter(F.col("label").isNull()).select(
        F.col("node").alias("target")
    )
    contacts = lookup_join(
        mentions.select(F.inline(bidirectional_edges)),
        unlabelled_authors,
        ["target"],
        "left_semi",
    ).distinct()
    propagated_labels = propagate_labels(authors.dropna(), contacts)
    return (
        authors.select("node")
        .join(propagated_labels, "node", "left")
        .select("node", F.coalesce("label", F.lit(UNKNOWN)), "step")
        .toDF("author_id", "country", "round_no")
    )


def _mention_edges(posts: DataFrame) -> DataFrame:
    """Return one ``(source, target)`` edge per mention, with null where a post has no author or no mentions."""
    return posts.select(
        F.col("author_id").alias("source"),
        F.explode_outer("mentioned_ids").alias("target"),
    )
