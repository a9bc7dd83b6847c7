"""Shared helpers for the built-in queries: reading common inputs and running streams to completion."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs.trend_tables import TrendSettings
from feedtide.operators.countries import CountryTagger
from feedtide.operators.sizes import estimated_bytes
from feedtide.session import shuffle_partitions
from feedtide.sources.deliveries import ReplayBatches
from feedtide.sources.tables import read_table, read_timed_posts, table_path
from feedtide.sources.topics import CapturedTopic
from feedtide.storage.scratch import create_scratch_folder
from feedtide.streaming.group import ROCKSDB_STATE, StreamGroup
from feedtide.streaming.sinks import parquet_sink

_INPUT_BYTES_PER_STATE_PARTITION = 4 * 2**20
_MIN_STATE_PARTITIONS = 2
_ROW_STATE_SPLIT = 4
# About half a million posts.
_MAX_INPUT_BYTES_PER_CORE_ON_HEAP = 64 * 2**20


def create_country_tagger(spark: SparkSession, data_dir: str) -> CountryTagger:
    """Create a country tagger from the gazetteer in ``data_dir``."""
    return CountryTagger(read_table(spark, data_dir, "gazetteer"))


def read_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored posts with a valid event time and tag each with its country."""
    return create_country_tagger(spark, data_dir).tag(read_timed_posts(spark, data_dir))


def captured_topic(data_dir: str) -> CapturedTopic:
    """Return the captured post topic in ``data_dir``."""
    return CapturedTopic(table_path(data_dir, "post_topic"))


def state_partitions(
    spark: SparkSession,
    data_dir: str,
    table: str,
    state_per_row: bool = False,
    deliveries: ReplayBatches | None = None,
) -> int:
    """Return the number of state store partitions for a stream over a stored table.

    Spark does not adapt the partition count as it does for batch queries, and each partition writes a file
    per micro-batch. The count therefore scales with table size, capped at the session's shuffle partitions.

    In every micro-batch, each task also reports metrics for all partitions, so overhead is quadratic in
    the partition count. Beyond one partition per core, the count therefore grows only with the square root
    of the batch size: the whole table, or the average replay batch in ``deliveries``, since each batch incurs
    that overhead. Set ``state_per_row`` for streams that keep individual rows in state. Their state is far
    larger than a count aggregation's, so it is split across several times as many partitions.
    """
    target_partitions = math.ceil(
        estimated_bytes(read_table(spark, data_dir, table))
        / _INPUT_BYTES_PER_STATE_PARTITION
    )
    num_batches = max(len(deliveries.names), 1) if deliveries else 1
    split_factor = _ROW_STATE_SPLIT if state_per_row else 1
    max_partitions = (
        max(
            spark.sparkContext.defaultParallelism,
            math.isqrt(target_partitions // num_batches),
        )
        * split_factor
    )
    return min(
        max(min(target_partitions, max_partitions), _MIN_STATE_PARTITIONS),
        shuffle_partitions(spark),
    )


def state_settings(spark: SparkSession, data_dir: str, table: str) -> dict[str, str]:
    """Return RocksDB state store settings for large tables, since a single backlog keeps all windows open at once."""
    bytes_per_core = (
        estimated_bytes(read_table(spark, data_dir, table))
        / spark.sparkContext.defaultParallelism
    )
    return ROCKSDB_STATE if bytes_per_core > _MAX_INPUT_BYTES_PER_CORE_ON_HEAP else {}


def create_stream_group(
    spark: SparkSession,
    data_dir: str,
    table: str,
    settings: Mapping[str, str] | None = None,
    state_per_row: bool = False,
    deliveries: ReplayBatches | None = None,
) -> StreamGroup:
    """Create a stream group with empty state, sized for streams over a stored table."""
    merged_settings = {**state_settings(spark, data_dir, table), **(settings or {})}
    num_partitions = state_partitions(spark, data_dir, table, state_per_row, deliveries)
    return StreamGroup(
        create_scratch_folder(spark, "state"), num_partitions, merged_settings
    )


def trend_settings(
    spark: SparkSession,
    data_dir: str,
    table: str = "post_topic",
    deliveries: ReplayBatches | None = None,
) -> TrendSettings:
    """Return the default trend job settings, with the state store sized for a stored table."""
    return TrendSettings(
        state_partitions=state_partitions(
            spark, data_dir, table, deliveries=deliveries
        ),
        stream_settings=state_settings(spark, data_dir, table),
    )


def run_to_table(
    group: StreamGroup,
    name: str,
    stream_df: DataFrame,
    deliveries: ReplayBatches | None = None,
) -> DataFrame:
    """Append a stream to a new Parquet table, as a single backlog or in replay batches, and read the table back."""
    output_dir = create_scratch_folder(group.spark, name)
    group.add(name, parquet_sink(stream_df, output_dir))
    for _ in deliveries.arrive() if deliveries else [None]:
        group.catch_up()
    return group.spark.read.schema(stream_df.schema).parquet(str(output_dir))
