"""Ingest the typed feed into topics as raw JSON, and dump the feed for replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.keywords import (
    TRACKED_KEYWORDS,
    KeywordRouter,
    filter_by_keywords,
)
from feedtide.operators.parsing import decode_feed, encode_feed, payload_columns
from feedtide.operators.skew import repartition_for_write
from feedtide.sources.layout import POST_SCHEMA_PATH, load_schema
from feedtide.sources.tables import column_name
from feedtide.sources.topics import WritableTopic
from feedtide.storage.files import SharedPath
from feedtide.streaming.group import StreamGroup
from feedtide.streaming.monitoring import observe_output
from feedtide.streaming.sinks import parquet_sink

POST_TOPIC = "tweets"
DELETE_TOPIC = "tweets-delete"

_SAFE_TOPIC_NAME_PATTERN = r"\A[A-Za-z0-9._-]{1,200}\z"
_ROUTED_SCHEMA = """
    topic string, post_id bigint, created_at bigint, received_at timestamp, text string,
    keywords array<string>, output string
"""


def build_ingest_job(
    posts: DataFrame,
    notices: DataFrame,
    post_topic: WritableTopic,
    delete_topic: WritableTopic,
    state_dir: SharedPath,
    keywords: Sequence[str] = TRACKED_KEYWORDS,
) -> StreamGroup:
    """Build a job that publishes posts matching a tracked keyword to one topic and all delete notices to another.

    Deletes are not applied here. Across restarts, delivery is exactly-once for a file-based topic and
    at-least-once for a broker.
    """
    group = StreamGroup(state_dir)
    matched_records = encode_feed(
        filter_by_keywords(posts, keywords), load_schema().names
    )
    group.add("posts", post_topic.publisher(observe_output(matched_records)))
    group.add(
        "delete_notices",
        delete_topic.publisher(observe_output(encode_feed(notices, ["Id"]))),
    )
    return group


def build_subscription_job(
    posts: DataFrame, router: KeywordRouter, path: SharedPath, state_dir: SharedPath
) -> StreamGroup:
    """Build a job that appends each topic's matching posts to its own partition, exactly once.

    Topic names that are unsafe as directory names are hashed. Posts are routed within each
    micro-batch, so the subscriptions can change or grow to any size between runs.
    """
    group = StreamGroup(state_dir)
    posts = posts.select("post_id", "created_at", "received_at", "text")
    routed_posts = group.relay(
        "routing", posts, router.route, cache=not router.routes_streams
    )
    partition_key = F.when(
        F.col("topic").rlike(_SAFE_TOPIC_NAME_PATTERN), F.col("topic")
    ).otherwise(F.sha2("topic", 256))
    partitioned_posts = repartition_for_write(
        routed_posts.withColumn("output", partition_key), ["output"]
    )
    group.add("subscriptions", parquet_sink(partitioned_posts, path, ["output"]))
    return group


def read_subscriptions(path: SharedPath) -> DataFrame:
    """Read the posts of all topics, each with its ``topic`` and matching ``keywords``."""
    return path.spark.read.schema(_ROUTED_SCHEMA).parquet(str(path)).drop("output")


def write_typed_posts(
    records: DataFrame, path: SharedPath, schema_path: str = POST_SCHEMA_PATH
) -> DataFrame:
    """Write all records, even malformed ones, with the full schema to a new directory, and return that table."""
    typed_posts = decode_feed(records, load_schema(schema_path))
    typed_posts.write.parquet(str(path))
    return path.spark.read.schema(typed_posts.schema).parquet(str(path))


def dump_feed(feed: DataFrame, path: SharedPath) -> None:
    """Write every post to a new directory as JSON Lines, with all fields under their payload keys."""
    feed.select(*payload_columns(load_schema().names)).write.json(str(path))


def load_feed(path: SharedPath) -> DataFrame:
    """Read a dump with the full post schema. Malformed lines raise an error to prevent silent data loss."""
    schema = load_schema()
    return path.spark.read.json(str(path), schema, mode="FAILFAST").toDF(
        *map(column_name, schema.names)
    )
