"""A deduplicated post store that applies delete notices regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.skew import repartition_for_write
from feedtide.storage.files import SharedPath
from feedtide.storage.versioned import VersionedTable

_SCHEMA = """
    id_range bigint, post_id bigint, deliveries bigint, first_received_at timestamp,
    last_received_at timestamp, deleted_at timestamp, text string
"""


class PostStore:
    """Posts keyed by id. A delete leaves a tombstone row without text, so a redelivery cannot restore the post.

    Rows are partitioned into ranges of ``2 ** range_bits`` ids. Ids increase over time and the default range
    covers about an hour, so a merge rewrites only the hours containing the posts it upserts or deletes.
    """

    def __init__(self, path: SharedPath, range_bits: int = 44):
        self._id_range = F.shiftright("post_id", range_bits).alias("id_range")
        # Retain only the current version, since older versions would still contain the deleted text.
        self.table = VersionedTable(path, ["id_range"], kept_versions=1)
        self.table.create(_SCHEMA)

    def add(
        self, posts: DataFrame, notices: DataFrame, delivery: int | None = None
    ) -> None:
        """Combine ``add_posts`` and ``add_notices`` in one merge, so the text of deleted posts is never written."""
        self.table.merge(
            self._post_rows(posts).union(self._notice_rows(notices)),
            _merge_posts,
            delivery,
        )

    def add_posts(self, posts: DataFrame, delivery: int | None = None) -> None:
        """Upsert posts, skipping those without an id. Idempotent when ``delivery`` is given."""
        self.table.merge(self._post_rows(posts), _merge_posts, delivery)

    def add_notices(self, notices: DataFrame) -> None:
        """Apply delete notices idempotently, erasing the text of the matching posts."""
        self.table.merge(self._notice_rows(notices), _merge_posts)

    def _post_rows(self, posts: DataFrame) -> DataFrame:
        received_at = F.col("received_at")
        return posts.filter(F.col("post_id").isNotNull()).select(
            self._id_range,
            "post_id",
            F.lit(1).cast("long").alias("deliveries"),
            received_at.alias("first_received_at"),
            received_at.alias("last_received_at"),
            F.lit(None).cast("timestamp").alias("deleted_at"),
            "text",
        )

    def _notice_rows(self, notices: DataFrame) -> DataFrame:
        return notices.select(
            self._id_range,
            "post_id",
            F.lit(0).cast("long").alias("deliveries"),
            F.lit(None).cast("timestamp").alias("first_received_at"),
            F.lit(None).cast("timestamp").alias("last_received_at"),
            F.col("received_at").alias("deleted_at"),
            F.lit(None).cast("string").alias("text"),
        )

    def read(self) -> DataFrame:
        """Return each id with its ``status``: ``live``, ``deleted``, or ``unseen`` if there is only a delete notice."""
        status = (
            F.when(F.col("deleted_at").isNull(), "live")
            .when(F.col("deliveries") > 0, "deleted")
            .otherwise("unseen")
        )
        return self.table.read().select(
            "post_id",
            status.alias("status"),
            "deliveries",
            "first_received_at",
            "deleted_at",
            "text",
        )


def _merge_posts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    latest_first_key = F.struct(
        -F.unix_micros("last_received_at"), F.col("text").isNull(), "text"
    )
    merged = (
        stored.union(changes)
        .groupBy("id_range", "post_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.min("deleted_at").alias("deleted_at"),
            F.when(F.min("deleted_at").isNull(), F.min(latest_first_key)["text"]).alias(
                "text"
            ),
        )
    )
    return repartition_for_write(merged, ["id_range"])
