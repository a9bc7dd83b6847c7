"""Streaming queries over the stored feed, read as a single backlog or replayed in hourly batches in arrival order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.time import HOUR, MINUTE, timestamp_literal
from feedtide.jobs.rollout import LiveGazetteer, count_posts_by_live_country
from feedtide.jobs.signals import RankingHistory, VolumeAlerts
from feedtide.jobs.trend_tables import StoredOutput
from feedtide.jobs.volume_log import VolumeMetricsJob
from feedtide.operators import trends
from feedtide.operators.lateness import compute_delay_losses
from feedtide.operators.parsing import decode_posts
from feedtide.operators.windows import SLIDING
from feedtide.plans.support import (
    create_country_tagger,
    run_to_table,
    create_stream_group,
)
from feedtide.sources.deliveries import ReplayBatches
from feedtide.sources.layout import load_schema
from feedtide.sources.tables import (
    read_posts,
    read_table,
    read_timed_posts,
    row_position,
    stream_posts,
    stream_table,
)
from feedtide.storage.batch_log import BatchLog
from feedtide.storage.results import FolderStore
from feedtide.storage.scratch import create_scratch_folder
from feedtide.streaming import stateful
from feedtide.streaming.sinks import parquet_sink

log = logging.getLogger(__name__)

_SNAPSHOT_SCHEMA = "delivery timestamp, window_start timestamp, window_end timestamp, hashtag string, num bigint"


def stream_late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per sliding window in arrival order. Late posts only count toward windows that are still open.

    Spark only reports the partial aggregates it drops, so the affected posts are counted and logged separately.
    """
    batches = ReplayBatches(
        read_timed_posts(spark, data_dir).select("received_at", "event_time")
    )
    counts = trends.post_counts(batches.stream(spark))
    group = create_stream_group(spark, data_dir, "posts", deliveries=batches)
    closed_counts = run_to_table(group, "closed_totals", counts, batches)
    losses = compute_delay_losses(
        batches.read(), [SLIDING.delay // MINUTE], trigger_period=HOUR
    ).first()
    log.info(
        "%d posts came too late for some windows, and %d for all",
        losses.partly_lost_posts,
        losses.lost_posts,
    )
    return closed_counts


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each minute's post count once, after a one-minute watermark delay, and evict its state to allow long runs."""
    batches = ReplayBatches(
        read_posts(spark, data_dir).select("received_at", "event_time")
    )
    counts = trends.PER_MINUTE.stored_form(trends.minute_counts(batches.stream(spark)))
    group = create_stream_group(spark, data_dir, "posts", deliveries=batches)
    return run_to_table(group, "closed_minutes", counts, batches)


def stream_latest_window_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the hashtag result table after each batch. Each snapshot contains only the latest closed window."""
    batches = ReplayBatches(
        read_posts(spark, data_dir).select("received_at", "event_time", "hashtags")
    )
    scratch_dir = create_scratch_folder(spark, "snapshots")
    store = FolderStore(scratch_dir / "tables")
    group = create_stream_group(spark, data_dir, "posts", deliveries=batches)
    table = trends.HASHTAGS
    group.add(
        table.name,
        StoredOutput(store).sink(table, trends.hashtag_counts(batches.stream(spark))),
    )

    snapshots = BatchLog(scratch_dir / "snapshots", _SNAPSHOT_SCHEMA)
    for batch_time in batches.arrive():
        group.catch_up()
        snapshots.append(
            table.count_form(store.read(table.name)).withColumn(
                "delivery", timestamp_literal(batch_time)
            ),
            batch_time,
        )
    return snapshots.read()


def stream_rows_written_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch counts of input rows, rows missing an event time, and output rows."""
    batches = ReplayBatches(
        read_posts(spark, data_dir).select("received_at", "event_time")
    )
    group = create_stream_group(spark, data_dir, "posts", deliveries=batches)
    job = VolumeMetricsJob(
        batches.stream(spark), create_scratch_folder(spark, "volume"), group
    )
    for batch_time in batches.arrive():
        job.process(batch_time)
    return job.read_log()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per sliding window after deduplicating redelivered posts."""
    counts = stateful.distinct_post_counts(
        stream_posts(spark, data_dir).select("post_id", "event_time")
    )
    return run_to_table(
        create_stream_group(spark, data_dir, "posts", state_per_row=True),
        "distinct_totals",
        counts,
    )


def stream_match_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts deleted shortly after arrival using a stream-stream join of posts and delete notices."""
    posts = stream_posts(spark, data_dir).withColumn("position", row_position())
    matches = stateful.match_deletes(
        posts, stream_table(spark, data_dir, "delete_notices")
    )
    return run_to_table(
        create_stream_group(spark, data_dir, "posts", state_per_row=True),
        "withdrawn_posts",
        matches,
    )


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the top 20 hashtags by count as each sliding window closes."""
    rankings = RankingHistory(create_scratch_folder(spark, "rankings"))
    group = create_stream_group(spark, data_dir, "posts")
    group.add("top_hashtags", rankings.sink(stream_posts(spark, data_dir)))
    group.catch_up()
    return rankings.read()


def stream_hashtag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hashtag activity, emitting each session once its inactivity gap has elapsed."""
    sessions = stateful.sessionize_hashtags(
        stream_posts(spark, data_dir).select("event_time", "hashtags")
    )
    return run_to_table(
        create_stream_group(spark, data_dir, "posts", stateful.SESSION_WINDOW_SETTINGS),
        "episodes",
        sessions,
    )


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a country's sliding-window post count crosses the dashboard threshold in either direction."""
    group = create_stream_group(spark, data_dir, "posts")
    posts = stream_posts(spark, data_dir).select("event_time", "location")
    alerts = VolumeAlerts(create_scratch_folder(spark, "alerts"))
    group.add(
        "volume_alerts",
        alerts.sink(
            stateful.tag_stream(group, posts, create_country_tagger(spark, data_dir))
        ),
    )
    group.catch_up()
    return alerts.read()


def approx_window_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct author count per closed sliding window and country."""
    group = create_stream_group(spark, data_dir, "posts")
    posts = stream_posts(spark, data_dir).select("event_time", "location", "author_id")
    author_counts = stateful.window_authors(
        group, posts, create_country_tagger(spark, data_dir)
    )
    return run_to_table(group, "window_authors", author_counts).drop("window_end")


def stream_gazetteer_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in batches and count posts by country, publishing the gazetteer changes halfway through."""
    batches = ReplayBatches(read_table(spark, data_dir, "post_topic", spread=True))
    gazetteer = LiveGazetteer(create_scratch_folder(spark, "gazetteer"))
    gazetteer.start(read_table(spark, data_dir, "gazetteer"))
    posts = decode_posts(batches.stream(spark), load_schema(), ["location"]).select(
        "event_time", "location"
    )
    group = create_stream_group(spark, data_dir, "post_topic", deliveries=batches)
    counts = count_posts_by_live_country(group, posts, gazetteer).drop("window_end")
    output_dir = create_scratch_folder(spark, "countries")
    group.add("countries", parquet_sink(counts, output_dir))
    for batch_index, _ in enumerate(batches.arrive()):
        if batch_index == len(batches.names) // 2:
            gazetteer.publish(read_table(spark, data_dir, "gazetteer_changes"))
        group.catch_up()
    return spark.read.schema(counts.schema).parquet(str(output_dir))
