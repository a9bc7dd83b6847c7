"""Sliding-window hashtag counts, updated incrementally per delivery so that late posts correct past windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import HOUR, timestamp_literal, period_index
from feedtide.operators.skew import repartition_for_write
from feedtide.operators.trends import hashtag_counts
from feedtide.operators.windows import SLIDING, Windows
from feedtide.storage.files import SharedPath
from feedtide.storage.versioned import VersionedTable

_SCHEMA = """
    window_hour bigint, window_start timestamp, hashtag string, num bigint,
    first_delivery timestamp, last_delivery timestamp
"""


class HashtagHistory:
    """Counts per window and hashtag, with the first and last delivery that contributed.

    The table is partitioned by window start hour. Late posts append small parts, which are summed
    on read. A partition is compacted only when it reaches ``max_parts`` parts.
    """

    def __init__(
        self, path: SharedPath, windows: Windows = SLIDING, max_parts: int = 12
    ):
        self._windows = windows
        self._max_parts = max_parts
        self._table = VersionedTable(path, ["window_hour"])
        self._table.create(_SCHEMA)

    def add_delivery(self, posts: DataFrame, delivery: int) -> bool:
        """Merge a delivery's hashtag counts idempotently, and return whether they were applied.

        A delivery is identified by a timestamp in epoch seconds.
        """
        changes = hashtag_counts(posts, self._windows).select(
            period_index("window_start", HOUR).alias("window_hour"),
            "window_start",
            "hashtag",
            "num",
            timestamp_literal(delivery).alias("first_delivery"),
            timestamp_literal(delivery).alias("last_delivery"),
        )
        return self._table.merge(changes, _merge_counts, delivery, self._max_parts)

    def deliveries(self) -> list[int]:
        """Return the deliveries already applied, oldest first."""
        return self._table.deliveries()

    def read(self) -> DataFrame:
        return _aggregate_counts(self._table.read())


def _merge_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return repartition_for_write(
        _aggregate_counts(stored.union(changes)), ["window_hour"]
    )


def _aggregate_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("window_hour", "window_start", "hashtag").agg(
        F.sum("num").alias("num"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
