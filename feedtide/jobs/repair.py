"""Reconcile streaming country counts, which drop late posts, against a batch recount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import timestamp_literal, utc_date
from feedtide.jobs.checks import require, require_empty
from feedtide.operators.trends import country_counts
from feedtide.operators.windows import (
    SLIDING,
    Windows,
    filter_created_between,
    is_closed,
)
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import MaterializedFrame, materialize
from feedtide.storage.versioned import VersionedTable

_KEY_COLUMNS = ["window_start", "window_end", "country"]
_SCHEMA = "window_start timestamp, window_end timestamp, country string, num bigint, window_date date"


class CountryHistory:
    """Post counts per closed window and country, partitioned by date."""

    def __init__(self, path: SharedPath, windows: Windows = SLIDING):
        self._windows = windows
        self._table = VersionedTable(path, ["window_date"])
        self._table.create(_SCHEMA)

    def add_streamed(self, counts: DataFrame) -> None:
        """Insert the counts emitted by a stream. Existing rows are kept, since they may have been repaired."""
        self._table.merge(_with_window_date(counts), _upsert_counts)

    def read(self) -> DataFrame:
        return self._table.read().drop("window_date")

    def repair(
        self, posts: DataFrame, as_of: int | None, since: int | None = None
    ) -> DataFrame:
        """Recount the windows closed at ``as_of`` from tagged posts, then upsert and return the corrections.

        With ``since``, only windows that start at or after it are checked, and only their posts are read.
        """
        window_filter = is_closed(self._windows, as_of)
        if since is not None:
            posts = filter_created_between(posts, since, as_of or since)
            window_filter &= F.col("window_start") >= timestamp_literal(since)
        batch_counts = materialize(
            country_counts(posts, self._windows).filter(window_filter)
        )
        num_decreased = F.count_if(F.col("recounted_num") < F.col("streamed_num"))
        corrections = MaterializedFrame(
            _diff_counts(self.read().filter(window_filter), batch_counts),
            lowered=num_decreased,
        )
        require(
            not corrections.figures["lowered"],
            "the recount lacks posts that the stream has counted",
        )

        corrected_counts = _with_window_date(
            corrections.rows.withColumnRenamed("recounted_num", "num")
        )
        self._table.merge(
            corrected_counts, lambda stored, updates: _upsert_counts(updates, stored)
        )
        require_empty(
            _diff_counts(self.read().filter(window_filter), batch_counts),
            "the repaired history differs from the recount",
        )
        repair_type = F.when(F.col("streamed_num") == 0, "insert").otherwise("update")
        return corrections.rows.drop("window_end").withColumn("repair", repair_type)


def _with_window_date(counts: DataFrame) -> DataFrame:
    return counts.select(
        *_KEY_COLUMNS, "num", utc_date("window_start").alias("window_date")
    )


def _upsert_counts(preferred: DataFrame, others: DataFrame) -> DataFrame:
    return preferred.unionByName(others.join(preferred, _KEY_COLUMNS, "left_anti"))


def _diff_counts(streamed_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    return (
        streamed_counts.withColumnRenamed("num", "streamed_num")
        .unionByName(
            batch_counts.withColumnRenamed("num", "recounted_num"),
            allowMissingColumns=True,
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("streamed_num", "recounted_num")
            )
        )
        .filter(F.col("streamed_num") != F.col("recounted_num"))
    )
