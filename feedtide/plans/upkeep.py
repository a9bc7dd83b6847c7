"""Table maintenance: archiving, backfills, upserts and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs.archive import build_archive_job, read_archive
from feedtide.jobs.backfill import backfill, get_history_table
from feedtide.jobs.hashtag_history import HashtagHistory
from feedtide.jobs.post_store import PostStore
from feedtide.jobs.profiles import AuthorTable
from feedtide.jobs.repair import CountryHistory
from feedtide.operators.authors import extract_profiles
from feedtide.operators.trends import country_counts
from feedtide.operators.windows import latest_time
from feedtide.plans.support import (
    captured_topic,
    create_country_tagger,
    read_tagged_posts,
    run_to_table,
    create_stream_group,
)
from feedtide.sources.deliveries import ReplayBatches
from feedtide.sources.tables import read_table, read_timed_posts
from feedtide.storage.scratch import create_scratch_folder


def stream_archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's posts with a valid event time, partitioned by event date and hour, and read them back."""
    return _archive_and_read_posts(spark, data_dir).select(
        "partition_no",
        "record_offset",
        "post_id",
        "event_time",
        "event_date",
        "event_hour",
        "country",
    )


def backfill_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every window of all five aggregations from stored posts, partitioned by date."""
    return _run_backfill(read_tagged_posts(spark, data_dir))


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, then backfill all five aggregations from the archive alone, as if broker retention had expired."""
    return _run_backfill(_archive_and_read_posts(spark, data_dir))


def _archive_and_read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "archive")
    archive_dir = scratch_dir / "posts"
    build_archive_job(
        captured_topic(data_dir),
        create_country_tagger(spark, data_dir),
        archive_dir,
        scratch_dir / "state",
    ).catch_up()
    return read_archive(archive_dir)


def _run_backfill(posts: DataFrame) -> DataFrame:
    history = get_history_table(create_scratch_folder(posts.sparkSession, "history"))
    backfill(posts, history)
    return history.read()


def upsert_hashtag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sliding-window hashtag counts in hourly batches, then replay the last batch to simulate crash recovery."""
    batches = ReplayBatches(
        read_timed_posts(spark, data_dir).select(
            "received_at", "event_time", "hashtags"
        )
    )
    history_dir = create_scratch_folder(spark, "hashtag-history")
    history = HashtagHistory(history_dir)
    for batch_time in batches.arrive():
        history.add_delivery(batches.read(batch_time), batch_time)

    recovered_history = HashtagHistory(history_dir)
    for batch_time in recovered_history.deliveries()[-1:]:
        recovered_history.add_delivery(batches.read(batch_time), batch_time)
    return recovered_history.read().drop("window_hour")


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the posts, merge in the delete notices, and return the status of each post ID."""
    store = PostStore(create_scratch_folder(spark, "post-store"))
    store.add_posts(read_table(spark, data_dir, "posts"))
    store.add_notices(read_table(spark, data_dir, "delete_notices"))
    return store.read()


def author_profiles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's latest profile and country from hourly batches."""
    batches = ReplayBatches(extract_profiles(read_timed_posts(spark, data_dir)))
    authors = AuthorTable(
        create_scratch_folder(spark, "authors"), create_country_tagger(spark, data_dir)
    )
    group = create_stream_group(spark, data_dir, "posts")
    group.add("authors", authors.sink(batches.stream(spark)))
    for _ in batches.arrive():
        group.catch_up()
    return authors.read()


def repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream country counts in arrival order, then correct closed windows from which late posts were dropped."""
    batches = ReplayBatches(
        read_tagged_posts(spark, data_dir).select(
            "received_at", "event_time", "country"
        )
    )
    counts = country_counts(batches.stream(spark))
    history = CountryHistory(create_scratch_folder(spark, "country-history"))
    group = create_stream_group(spark, data_dir, "posts", deliveries=batches)
    history.add_streamed(run_to_table(group, "countries", counts, batches))
    received_posts = batches.read()
    return history.repair(received_posts, latest_time(received_posts))
