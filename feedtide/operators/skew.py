"""Joins and writes that handle data skew.

Each join takes a DataFrame whose keys may be skewed and a lookup table with few rows per key. A lookup
within the session's broadcast threshold is left for Spark to broadcast. Otherwise, hot keys are
detected first, their rows are salted, and their lookup rows are replicated for each salt value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.sizes import within_broadcast_threshold
from feedtide.session import shuffle_partitions
from feedtide.storage.scratch import MaterializedFrame, cached

HOT_KEY_ROWS_SETTING = "spark.feedtide.hotKeyRows"

# Keys below this row count are small enough for a single task.
_DEFAULT_HOT_KEY_ROWS = 100_000
# Only the most frequent keys are salted. Any key beyond this limit holds at most 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_WRITERS_PER_FOLDER = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join. Pass ``row_count`` to skip hot key detection on small inputs."""
    is_small_input = row_count is not None and row_count <= _get_hot_key_threshold(df)
    if is_small_input or within_broadcast_threshold(lookup):
        return df.join(lookup, list(keys), how)
    hot_keys = _HotKeys.find(df, keys)
    return hot_keys.join(hot_keys.split(df), lookup, how)


@contextmanager
def joined_repeatedly(
    table: MaterializedFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins ``table`` to a lookup, shuffling ``table`` at most once."""
    df = table.rows

    @cache
    def salt_and_repartition() -> tuple[_HotKeys, DataFrame]:
        hot_keys = _HotKeys.find(df, keys)
        partitioned_df = hot_keys.split(df).repartition(
            shuffle_partitions(df.sparkSession), *hot_keys.join_keys
        )
        return hot_keys, stack.enter_context(cached(partitioned_df))

    def join(lookup: DataFrame) -> DataFrame:
        if table.count <= _get_hot_key_threshold(df) or within_broadcast_threshold(
            lookup
        ):
            return df.join(lookup, list(keys))
        hot_keys, partitioned_df = salt_and_repartition()
        return hot_keys.join(partitioned_df, lookup.hint("shuffle_hash"), "inner")

    with ExitStack() as stack:
        yield join


def repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition by the output partition columns to avoid writing many small files.

    Each output partition is salted across several writers, and Spark splits oversized partitions further.
    """
    salted_df = df.withColumn("_writer", F.spark_partition_id() % _WRITERS_PER_FOLDER)
    return salted_df.hint("rebalance", *partition_cols, "_writer").drop("_writer")


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )


@dataclass(frozen=True)
class _HotKeys:
    keys: Sequence[str]
    hashes: Sequence[int] = ()
    shards: int = 1
    # Hashes depend on the data type, so lookup keys are cast to the skewed side's types before hashing.
    key_types: Sequence[str] = ()

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> _HotKeys:
        threshold = _get_hot_key_threshold(df)
        hot_key_counts = (
            df.groupBy(F.xxhash64(*keys).alias("hash"))
            .count()
            .filter(F.col("count") > threshold)
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        if not hot_key_counts:
            return cls(keys)
        num_shards = min(
            4 * hot_key_counts[0]["count"] // threshold,
            4 * shuffle_partitions(df.sparkSession),
        )
        return cls(
            keys,
            [row["hash"] for row in hot_key_counts],
            num_shards,
            [dict(df.dtypes)[key] for key in keys],
        )

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, "_shard"] if self.hashes else list(self.keys)

    def split(self, df: DataFrame) -> DataFrame:
        """Salt hot keys by partition ID, which distributes even exact duplicates and is stable across retries."""
        if not self.hashes:
            return df
        return df.withColumn(
            "_shard",
            F.when(self._is_hot(), F.spark_partition_id() % self.shards).otherwise(0),
        )

    def join(self, salted_df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        if self.hashes:
            last_shard = F.when(self._is_hot(), self.shards - 1).otherwise(0)
            lookup = lookup.withColumn(
                "_shard", F.explode(F.sequence(F.lit(0), last_shard))
            )
        return salted_df.join(lookup, self.join_keys, how).drop("_shard")

    def _is_hot(self) -> Column:
        typed_keys = (
            F.col(key).try_cast(key_type)
            for key, key_type in zip(self.keys, self.key_types)
        )
        return F.xxhash64(*typed_keys).isin(list(self.hashes))
