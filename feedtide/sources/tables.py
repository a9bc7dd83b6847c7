"""Batch and streaming readers for the input tables, using explicit schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from feedtide.functions.time import event_time, is_valid_epoch_millis
from feedtide.sources.layout import load_schema
from feedtide.storage.files import SharedPath

_SCHEMAS = {
    "post_topic": (
        "partition_no bigint, record_offset bigint, received_at timestamp, record_key binary, payload binary"
    ),
    "delete_notices": "post_id bigint, received_at timestamp",
    "gazetteer": "name string, kind string, country string, priority bigint",
    "gazetteer_changes": (
        "change_id bigint, change_type string, name string, kind string, country string, priority bigint"
    ),
    "tracked_keywords": "topic string, keyword string",
    "location_labels": "label_id bigint, location_text string, country string, held_out boolean",
    "panel_requests": (
        "request_id bigint, requested_at timestamp, panel string, range_from timestamp, range_to timestamp"
    ),
}

_MIN_REPARTITION_BYTES = 2**20
# A quarter of the default Parquet row group size.
_REPARTITION_BYTES_PER_CORE = 32 * 2**20
_REPARTITION_CHUNK_ROWS = 64

_RENAMED_KEYS = {"Id": "post_id", "User": "author"}
_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def column_name(payload_key: str) -> str:
    """Map a top-level payload key to its column name in the ``posts`` table."""
    return (
        _RENAMED_KEYS.get(payload_key) or _WORD_BOUNDARY.sub("_", payload_key).lower()
    )


@cache
def table_schema(name: str) -> StructType:
    """Return an input table's schema. The ``posts`` schema is derived from the post payload schema."""
    if name != "posts":
        return StructType.fromDDL(_SCHEMAS[name])
    fields = [
        StructField(column_name(field.name), field.dataType) for field in load_schema()
    ]
    return StructType([*fields, StructField("received_at", TimestampType())])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Batch-read an input table. Set ``spread`` before expensive per-row work; see ``repartition_single_file``."""
    path = table_path(data_dir, name)
    df = spark.read.schema(table_schema(name)).parquet(path)
    return repartition_single_file(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream an input table from the beginning. Files added later arrive as new micro-batches."""
    path = table_path(data_dir, name)
    df = stream_parquet(spark, path, table_schema(name))
    return repartition_single_file(df, path) if spread else df


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the source is a single file with too few row groups to use them all.

    A row group is the smallest unit a task can read. Directories and larger files are never shuffled.
    """
    file = SharedPath(df.sparkSession, path)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not file.is_file()
        or not _MIN_REPARTITION_BYTES
        < file.size()
        < cores * _REPARTITION_BYTES_PER_CORE
    ):
        return df
    return df.repartition(
        cores, F.floor(F.col("_metadata.row_index") / _REPARTITION_CHUNK_ROWS)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if SharedPath(spark, path).is_file():
        # The file source rejects a plain file path but accepts a glob that matches only that file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.parquet(path)


def row_position() -> Column:
    """Return the source file path and row index, which distinguish duplicates and are stable across retries."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


def with_post_columns(posts_df: DataFrame) -> DataFrame:
    """Add the flattened columns used by the operators to rows of the ``posts`` table."""
    return posts_df.withColumns(
        {
            "event_time": event_time(F.col("created_at")),
            "author_id": F.col("author.Id"),
            "location": F.col("author.Location"),
            "hashtags": F.col("hashtag_entities.Text"),
            "mentioned_ids": F.col("user_mention_entities.Id"),
        }
    )


def read_posts(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read all stored posts."""
    return with_post_columns(read_table(spark, data_dir, "posts", spread))


def read_timed_posts(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the stored posts that have a valid ``created_at`` timestamp."""
    return read_posts(spark, data_dir, spread).filter(
        is_valid_epoch_millis(F.col("created_at"))
    )


def stream_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored posts as a stream."""
    return with_post_columns(stream_table(spark, data_dir, "posts"))
