"""Queries for publishing posts to topics and consuming them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.jobs import ingest
from feedtide.jobs.census import profile_payload_schema
from feedtide.jobs.quarantine import Quarantine
from feedtide.operators.keywords import (
    TRACKED_KEYWORDS,
    KeywordRouter,
    filter_by_keywords,
    keyword_yield,
)
from feedtide.operators.parsing import extract_fields
from feedtide.operators.topic_health import audit_offsets
from feedtide.plans.support import captured_topic
from feedtide.sources.layout import POST_DETAILS_SCHEMA_PATH, load_schema, prune_schema
from feedtide.sources.tables import read_table, stream_table, with_post_columns
from feedtide.sources.topics import FolderTopic
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import create_scratch_folder


def ingest_feed_to_topics(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = TRACKED_KEYWORDS,
    post_topic: str = ingest.POST_TOPIC,
    delete_topic: str = ingest.DELETE_TOPIC,
) -> DataFrame:
    """Run the ingest job and return the records published to the post and delete topics."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    topics = {
        name: FolderTopic(str(scratch_dir / "topics" / name))
        for name in (post_topic, delete_topic)
    }
    posts = stream_table(spark, data_dir, "posts", spread=True)
    notices = stream_table(spark, data_dir, "delete_notices")
    ingest.build_ingest_job(
        posts,
        notices,
        topics[post_topic],
        topics[delete_topic],
        scratch_dir / "state",
        keywords,
    ).catch_up()

    post_records, delete_records = (
        topic.read(spark).withColumn("topic", F.lit(name))
        for name, topic in topics.items()
    )
    payload = F.col("payload").cast("string")
    return (
        post_records.union(delete_records)
        .withColumn(
            "record",
            F.from_json(payload, prune_schema(load_schema(), ["Id", "CreatedAt"])),
        )
        .select(
            "topic",
            F.col("record.Id").alias("post_id"),
            F.col("record.CreatedAt").alias("created_at"),
            payload,
        )
    )


def keyword_filter(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = TRACKED_KEYWORDS
) -> DataFrame:
    """Return posts whose text contains a tracked keyword as a whole word."""
    return filter_by_keywords(read_table(spark, data_dir, "posts"), keywords).select(
        "post_id", "received_at", "text"
    )


def route_by_tracked_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each post to every topic with a matching tracked keyword or phrase."""
    scratch_dir = create_scratch_folder(spark, "subscriptions")
    router = KeywordRouter(read_table(spark, data_dir, "tracked_keywords"))
    posts = stream_table(spark, data_dir, "posts", spread=True)
    ingest.build_subscription_job(
        posts, router, scratch_dir / "posts", scratch_dir / "state"
    ).catch_up()
    return ingest.read_subscriptions(scratch_dir / "posts").select(
        "topic", "post_id", "received_at", "keywords"
    )


def tracked_keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per subscription keyword to identify unmatched or redundant keywords."""
    router = KeywordRouter(read_table(spark, data_dir, "tracked_keywords"))
    return keyword_yield(read_table(spark, data_dir, "posts", spread=True), router)


def publish_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entire feed as JSON Lines and read it back with the full schema."""
    output_dir = create_scratch_folder(spark, "dump") / "posts"
    ingest.dump_feed(read_table(spark, data_dir, "posts", spread=True), output_dir)
    bitrates = F.transform(
        "media_entities.VideoVariants",
        lambda variants: F.array_max(variants["Bitrate"]),
    )
    return with_post_columns(ingest.load_feed(output_dir)).select(
        "post_id",
        "created_at",
        "text",
        "place",
        "author_id",
        "location",
        "hashtags",
        F.array_max(bitrates).alias("max_bitrate"),
    )


def parse_posts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse all topic records into a typed table in the new directory ``destination`` and return its main columns."""
    output_dir = (
        SharedPath(spark, destination)
        if destination
        else create_scratch_folder(spark, "parsed") / "posts"
    )
    typed_posts = ingest.write_typed_posts(
        read_table(spark, data_dir, "post_topic", spread=True), output_dir
    )
    return with_post_columns(typed_posts).select(
        "partition_no",
        "record_offset",
        "post_id",
        F.col("event_time").alias("created_at"),
        "text",
        "lang",
        "retweet",
        "place",
        "author_id",
        "location",
        "hashtags",
    )


def parse_with_layout_file(
    spark: SparkSession, data_dir: str, schema_path: str = POST_DETAILS_SCHEMA_PATH
) -> DataFrame:
    """Parse the topic with an alternative schema that includes typed place data and newer fields."""
    field_paths = {
        "post_id": "Id",
        "edit_count": "EditCount",
        "place_name": "Place.Name",
        "latitude": "GeoLocation.Latitude",
        "longitude": "GeoLocation.Longitude",
        "badge_kind": "User.Badge.Kind",
    }
    schema = prune_schema(load_schema(schema_path), field_paths.values())
    return extract_fields(
        read_table(spark, data_dir, "post_topic", spread=True), schema, field_paths
    ).drop("received_at")


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that would be silently dropped from all counts and return them with rejection reasons."""
    scratch_dir = create_scratch_folder(spark, "quarantine")
    quarantine = Quarantine(
        captured_topic(data_dir), scratch_dir / "records", scratch_dir / "state"
    )
    quarantine.catch_up()
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    return quarantine.rejected().select(
        "partition_no", "record_offset", "received_at", "reason", payload_bytes
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payload field path, its JSON types and when each was first seen. Also write a schema file."""
    records = read_table(spark, data_dir, "post_topic", spread=True)
    return profile_payload_schema(
        records, create_scratch_folder(spark, "census") / "layout.json"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range, offset gaps and redelivered records for each partition."""
    return audit_offsets(read_table(spark, data_dir, "post_topic"))
