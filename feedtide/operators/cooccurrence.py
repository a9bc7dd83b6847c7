"""Hashtag co-occurrence within posts. Only each post's distinct, non-null hashtags are counted."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.graph import connected_components
from feedtide.operators.skew import lookup_join
from feedtide.session import shuffle_partitions
from feedtide.storage.scratch import MaterializedFrame, materialize

# Longer hashtag lists are split into tiles of this length to distribute pair generation across tasks.
TILE_LENGTH = 64


def count_hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Return each co-occurring hashtag pair with its post count and Jaccard similarity."""
    hashtag_sets = _count_hashtag_sets(posts)
    pair_counts = _count_cooccurrences(
        hashtag_sets, _count_posts_per_hashtag(hashtag_sets), Fraction(0)
    )
    return pair_counts.select(
        "hashtag_a",
        "hashtag_b",
        "num",
        (F.col("num") / F.col("either")).alias("jaccard"),
    )


def cluster_hashtags(
    posts: DataFrame, min_posts: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each hashtag to a cluster: its connected component in the co-occurrence graph.

    Two hashtags are linked if they co-occur in at least ``min_posts`` posts with a Jaccard similarity
    of at least ``min_jaccard``. A cluster is named after its lexicographically smallest hashtag.
    """
    hashtag_sets = _count_hashtag_sets(posts)
    hashtag_counts = _count_posts_per_hashtag(hashtag_sets)
    edges = (
        _count_cooccurrences(
            hashtag_sets, hashtag_counts.filter(F.col("num") >= min_posts), min_jaccard
        )
        .filter(F.col("num") >= min_posts)
        .select(F.col("hashtag_a").alias("low"), F.col("hashtag_b").alias("high"))
    )
    non_root_members = connected_components(edges).toDF("hashtag", "cluster_name")
    cluster_sizes = non_root_members.groupBy("cluster_name").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    cluster_assignments = hashtag_counts.join(
        non_root_members, "hashtag", "left"
    ).withColumn("cluster_name", F.coalesce("cluster_name", "hashtag"))
    return lookup_join(
        cluster_assignments, cluster_sizes, ["cluster_name"], "left"
    ).select(
        "hashtag",
        "num",
        "cluster_name",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _count_hashtag_sets(posts: DataFrame) -> MaterializedFrame:
    """Return the distinct sorted hashtag sets, each with its ``posts`` count."""
    hashtags = F.sort_array(F.array_distinct(F.array_compact("hashtags")))
    hashtag_sets = (
        posts.filter(F.size("hashtags") > 0)
        .groupBy(hashtags.alias("hashtags"))
        .agg(F.count("*").alias("posts"))
    )
    is_tiled = F.size("hashtags") > TILE_LENGTH
    return MaterializedFrame(
        hashtag_sets.withColumn("set_id", F.monotonically_increasing_id()),
        tiled=F.count_if(is_tiled),
    )


def _count_posts_per_hashtag(hashtag_sets: MaterializedFrame) -> DataFrame:
    members = hashtag_sets.rows.select(F.explode("hashtags").alias("hashtag"), "posts")
    return materialize(members.groupBy("hashtag").agg(F.sum("posts").alias("num")))


def _build_tile_pairs(
    hashtag_sets: MaterializedFrame, hashtag_counts: DataFrame
) -> DataFrame:
    """Return each set's tile pairs, including self-pairs, as ``lesser`` and ``greater`` hashtag arrays."""
    members = hashtag_sets.rows.filter(F.size("hashtags") > 1).select(
        "set_id",
        "posts",
        F.floor((F.size("hashtags") - 1) / TILE_LENGTH).alias("last_tile"),
        F.posexplode("hashtags").alias("position", "hashtag"),
    )
    tile_index = F.floor(F.col("position") / TILE_LENGTH)
    tiled_members = (
        lookup_join(members, hashtag_counts, ["hashtag"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last_tile")))
        .withColumns(
            {
                "first": F.least(tile_index, "other"),
                "second": F.greatest(tile_index, "other"),
            }
        )
    )
    if hashtag_sets.figures["tiled"]:
        # Tiles are small until exploded into pairs, so Spark would otherwise coalesce them into one partition.
        tiled_members = tiled_members.repartition(
            shuffle_partitions(tiled_members.sparkSession), "set_id", "first", "second"
        )
    member = F.struct("hashtag", "num")
    return tiled_members.groupBy("set_id", "posts", "first", "second").agg(
        F.collect_list(F.when(tile_index == F.col("first"), member)).alias("lesser"),
        F.collect_list(F.when(tile_index == F.col("second"), member)).alias("greater"),
    )


def _count_cooccurrences(
    hashtag_sets: MaterializedFrame, hashtag_counts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return pairs from ``hashtag_counts`` that meet ``min_jaccard``, counting posts with both and with ``either``."""
    # Jaccard similarity is bounded by the ratio of the two counts, so pairs can be pruned before the shuffle.
    min_count = F.least("a.num", "b.num")
    max_count = F.greatest("a.num", "b.num")
    return (
        _build_tile_pairs(hashtag_sets, hashtag_counts)
        .withColumn("a", F.explode("lesser"))
        .withColumn("b", F.explode("greater"))
        .filter(F.col("a.hashtag") < F.col("b.hashtag"))
        .filter(
            min_count * min_jaccard.denominator >= max_count * min_jaccard.numerator
        )
        .groupBy(
            F.col("a.hashtag").alias("hashtag_a"), F.col("b.hashtag").alias("hashtag_b")
        )
        .agg(
            F.sum("posts").alias("num"),
            (F.max(min_count + max_count) - F.sum("posts")).alias("either"),
        )
        .filter(
            F.col("num") * min_jaccard.denominator
            >= F.col("either") * min_jaccard.numerator
        )
    )
