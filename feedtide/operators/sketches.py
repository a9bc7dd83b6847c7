"""Approximate hashtag statistics using bounded-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.time import HOUR, floor_time
from feedtide.operators.trends import non_null_hashtag_uses

# 2**13 HyperLogLog registers: at most 8 kB per sketch, and a standard error of about 1.2%.
SKETCH_PRECISION = 13

# Shard each hour's hashtags so that no single task merges all of that hour's partial sketches.
_SUMMARY_SHARDS = 16


def find_heavy_hitters(
    posts: DataFrame, min_share: float = 0.01, tolerance: float = 0.005
) -> DataFrame:
    """Find each hour's most frequent hashtags, with a count ``estimate`` and the hour's exact ``total``.

    Every hashtag with at least ``min_share`` of the total is reported, and none with less than ``min_share``
    minus ``tolerance``. Estimates are within half the tolerance. Memory use depends only on the tolerance.
    """
    threshold = min_share - tolerance / 2
    # A frequent-items sketch tracking n items has an error below 3.5 / n of its total input count.
    max_tracked = math.ceil(7 / tolerance)
    top_k = F.call_function(
        "approx_top_k",
        F.col("hashtag"),
        F.lit(math.ceil(2 / threshold)),
        F.lit(max_tracked),
    )
    return (
        non_null_hashtag_uses(posts)
        .groupBy(
            floor_time("event_time", HOUR).alias("hour_start"),
            F.pmod(F.xxhash64("hashtag"), _SUMMARY_SHARDS),
        )
        .agg(top_k.alias("leaders"), F.count("*").alias("uses"))
        .withColumn("total", F.sum("uses").over(Window.partitionBy("hour_start")))
        .select("hour_start", F.inline("leaders").alias("hashtag", "estimate"), "total")
        .filter(F.col("estimate") >= threshold * F.col("total"))
    )


def author_summaries(posts: DataFrame) -> DataFrame:
    """Return the usage count and a mergeable HyperLogLog sketch of authors for each hashtag and hour."""
    return (
        non_null_hashtag_uses(posts.filter(F.col("author_id").isNotNull()))
        .groupBy("hashtag", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("num"),
            F.hll_sketch_agg("author_id", SKETCH_PRECISION).alias("summary"),
        )
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct authors per hashtag from the output of ``author_summaries``."""
    cumulative_sketch = F.hll_union_agg("summary").over(
        Window.partitionBy("hashtag").orderBy("hour_start")
    )
    return sketches.select(
        "hashtag",
        "hour_start",
        "num",
        F.hll_sketch_estimate("summary").alias("authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("authors_so_far"),
    )
