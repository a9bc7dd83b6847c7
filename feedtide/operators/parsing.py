"""Deserialize topic records into typed posts and serialize posts back into records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtide.functions.evaluation import evaluate_once
from feedtide.functions.json import parse_object
from feedtide.functions.time import event_time, is_valid_epoch_millis
from feedtide.sources.layout import prune_schema
from feedtide.sources.tables import column_name

RECORD_POSITION = ("partition_no", "record_offset", "received_at")

# Maps each flattened post column to its field path in the payload.
_POST_PATHS = {
    "post_id": "Id",
    "created_at": "CreatedAt",
    "text": "Text",
    "retweet": "Retweet",
    "author_id": "User.Id",
    "location": "User.Location",
    "hashtags": "HashtagEntities.Text",
}


def with_parsed_record(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the payload with ``schema`` into ``record``, which is null unless the payload is a single JSON object."""
    return records.withColumn(
        "record", evaluate_once(parse_object(F.col("payload"), schema))
    )


def extract_fields(
    records: DataFrame, schema: StructType, paths: Mapping[str, str]
) -> DataFrame:
    """Select each record's position and one column per dotted path. Other fields are not parsed."""
    parsed = with_parsed_record(records, prune_schema(schema, paths.values()))
    fields = [F.col(f"record.{path}").alias(name) for name, path in paths.items()]
    return parsed.select(*RECORD_POSITION, *fields)


def decode_posts(
    records: DataFrame, schema: StructType, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each record's position, ``created_at``, ``event_time`` and the requested flattened post columns."""
    posts = extract_fields(
        records, schema, {name: _POST_PATHS[name] for name in ("created_at", *columns)}
    )
    return posts.withColumn("event_time", event_time(F.col("created_at")))


def decode_feed(records: DataFrame, schema: StructType) -> DataFrame:
    """Return each record's position and all schema fields, using the ``posts`` table's column names."""
    fields = [F.col("record")[key].alias(column_name(key)) for key in schema.names]
    return with_parsed_record(records, schema).select(*RECORD_POSITION, *fields)


def payload_columns(payload_keys: Sequence[str]) -> list[Column]:
    """Return columns of the ``posts`` table aliased to their payload keys."""
    return [F.col(column_name(key)).alias(key) for key in payload_keys]


def encode_feed(feed: DataFrame, payload_keys: Sequence[str]) -> DataFrame:
    """Serialize rows as topic records: ``payload`` is plain JSON with the given keys and ``record_key`` holds the ID.

    Rows without an ID get a null key, so they are distributed across the topic's partitions.
    """
    key_json = F.to_json(F.struct(F.col("post_id").alias("Id")))
    return feed.select(
        F.when(F.col("post_id").isNotNull(), key_json).alias("record_key"),
        F.to_json(F.struct(*payload_columns(payload_keys))).alias("payload"),
    )


def rejection_reason() -> Column:
    """Return the reason a record has no event time, or null if it has one. Requires the parsed ``record`` column."""
    created_at = F.col("record.CreatedAt")
    return (
        F.when(F.zeroifnull(F.length("payload")) == 0, "empty")
        .when(F.col("record").isNull(), "not_json_object")
        .when(created_at.isNull(), "no_time")
        .when(~is_valid_epoch_millis(created_at), "time_out_of_range")
    )
