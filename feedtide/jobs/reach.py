"""Hourly sketches of each hashtag's authors, for estimating reach over any time range without rereading posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import HOUR, period_index
from feedtide.operators.sketches import author_summaries, reach
from feedtide.operators.skew import repartition_for_write
from feedtide.storage.files import SharedPath
from feedtide.storage.versioned import VersionedTable

_SCHEMA = (
    "hashtag string, hour_start timestamp, hour_no bigint, num bigint, summary binary"
)


class AuthorSketches:
    """Bounded-size HyperLogLog sketches per hashtag and hour, partitioned by hour.

    Late posts append small parts, and a partition is compacted only when it reaches ``max_parts`` parts.
    """

    def __init__(self, path: SharedPath, max_parts: int = 12):
        self._max_parts = max_parts
        self._table = VersionedTable(path, ["hour_no"])
        self._table.create(_SCHEMA)

    def add_posts(self, posts: DataFrame, delivery: int | None = None) -> None:
        """Merge timestamped posts into their hourly sketches. Idempotent when ``delivery`` is given."""
        changes = author_summaries(posts).withColumn(
            "hour_no", period_index("hour_start", HOUR)
        )
        self._table.merge(changes, _merge_sketches, delivery, self._max_parts)

    def reach(self, since: int = 0) -> DataFrame:
        """Estimate each hashtag's distinct authors, both per hour and cumulatively from ``since``."""
        return reach(
            _aggregate_sketches(
                self._table.read().filter(F.col("hour_no") * HOUR >= since)
            )
        )


def _merge_sketches(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return repartition_for_write(
        _aggregate_sketches(stored.union(changes)), ["hour_no"]
    )


def _aggregate_sketches(partial_sketches: DataFrame) -> DataFrame:
    return partial_sketches.groupBy("hashtag", "hour_start", "hour_no").agg(
        F.sum("num").alias("num"), F.hll_union_agg("summary").alias("summary")
    )
