"""Trend job queries over a captured topic: full run, restarts, dry run, live service and individual aggregations."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.cli.commands import run_command
from feedtide.functions.time import timestamp_literal
from feedtide.jobs.tagging import tagged_records, build_tagging_job
from feedtide.jobs.trend_tables import StoredOutput, read_stored_counts, build_trend_job
from feedtide.operators import trends
from feedtide.operators.countries import TRACKED_COUNTRY
from feedtide.operators.parsing import decode_posts
from feedtide.plans.support import (
    captured_topic,
    create_country_tagger,
    run_to_table,
    create_stream_group,
    trend_settings,
)
from feedtide.sources.deliveries import ReplayBatches
from feedtide.sources.layout import load_schema
from feedtide.sources.tables import read_table, table_path
from feedtide.storage.results import FolderStore
from feedtide.storage.scratch import create_scratch_folder
from feedtide.storage.versioned import VersionedTable
from feedtide.streaming.group import ROCKSDB_STATE, TRIGGER_PERIOD
from feedtide.streaming.monitoring import observe_times
from feedtide.streaming.sinks import complete_sink
from feedtide.streaming.stateful import pre_aggregated_counts


def trend_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend job through its CLI entry point and return the final contents of its five result tables."""
    scratch_dir = create_scratch_folder(spark, "trends")
    results_dir = scratch_dir / "tables"
    state_dir = scratch_dir / "state"
    run_command(
        spark,
        [
            *_build_trends_command(spark, data_dir),
            f"--results-dir={results_dir}",
            f"--state-dir={state_dir}",
        ],
    )
    return trends.union_counts(read_stored_counts(FolderStore(results_dir)))


def trend_tables_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the trend job after each hourly batch and return all emitted windows and per-minute counts."""
    scratch_dir = create_scratch_folder(spark, "restarts")
    batches = ReplayBatches(read_table(spark, data_dir, "post_topic", spread=True))
    store = FolderStore(scratch_dir / "tables")
    output = StoredOutput(store, history=scratch_dir / "history")
    settings = trend_settings(spark, data_dir, deliveries=batches)
    job = build_trend_job(
        batches,
        create_country_tagger(spark, data_dir),
        output,
        scratch_dir / "state",
        settings,
    )
    for _ in batches.arrive():
        job.catch_up()
    job.catch_up()
    minute_counts = store.read(trends.PER_MINUTE.name)
    return trends.union_counts({**output.histories(), trends.PER_MINUTE: minute_counts})


def trend_tables_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend job with ``--dry-run`` and summarize what it would have written to each result table."""
    dry_run_output = run_command(
        spark, [*_build_trends_command(spark, data_dir), "--dry-run"]
    )
    table_summaries = [
        F.struct(
            F.lit(table.name).alias("result_table"),
            F.lit(totals.num_rows).cast("long").alias("num_rows"),
            F.lit(totals.total).cast("long").alias("total"),
            timestamp_literal(totals.last_window_end).alias("last_window_end"),
        )
        for table, totals in dry_run_output.totals.items()
    ]
    return spark.tvf.inline(F.array(*table_summaries))


def live_trend_service(
    spark: SparkSession, data_dir: str, period: float = TRIGGER_PERIOD
) -> DataFrame:
    """Start the trend job as a long-running service and stop it after its first refresh of the five result tables.

    Return the tables' rows and whether that refresh, which covers the entire backlog, finished within one trigger period.
    The ``trends`` command runs the same service indefinitely against a broker and a database.
    """
    scratch_dir = create_scratch_folder(spark, "service")
    store = FolderStore(scratch_dir / "tables")
    settings = trend_settings(spark, data_dir)
    tagger = create_country_tagger(spark, data_dir)
    job = build_trend_job(
        captured_topic(data_dir),
        tagger,
        StoredOutput(store),
        scratch_dir / "state",
        settings,
    )
    start_time = time.monotonic()
    job.serve_first_period(period)
    within_period = time.monotonic() - start_time <= period
    return trends.union_counts(read_stored_counts(store)).withColumn(
        "within_period", F.lit(within_period)
    )


def stream_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's posts per sliding window, emitting each window once when it closes."""
    return _run_streaming_count(spark, data_dir, trends.TOTALS)


def stream_posts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's posts per minute in complete output mode, including the current minute and all late posts."""
    counts = trends.PER_MINUTE.stored_form(
        trends.minute_counts(_stream_topic_posts(spark, data_dir))
    )
    table = VersionedTable(create_scratch_folder(spark, trends.PER_MINUTE.name))
    table.create(counts.schema)
    group = create_stream_group(spark, data_dir, "post_topic")
    group.add(trends.PER_MINUTE.name, complete_sink(counts, table))
    group.catch_up()
    return table.read()


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's hashtag occurrences per closed sliding window."""
    return _run_streaming_count(spark, data_dir, trends.HASHTAGS, "hashtags")


def stream_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's posts per closed sliding window and author country."""
    return _run_streaming_count(spark, data_dir, trends.COUNTRIES, "location")


def stream_country_hashtag_counts(
    spark: SparkSession, data_dir: str, country: str = TRACKED_COUNTRY
) -> DataFrame:
    """Count hashtags from authors in ``country`` per closed sliding window. Only their posts advance the watermark."""
    return _run_streaming_count(
        spark,
        data_dir,
        trends.COUNTRY_HASHTAGS,
        "location",
        "hashtags",
        country=country,
    )


def stream_country_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and tag each record with its author's country."""
    scratch_dir = create_scratch_folder(spark, "tagging")
    output_table = tagged_records(scratch_dir / "records")
    build_tagging_job(
        captured_topic(data_dir),
        create_country_tagger(spark, data_dir),
        output_table,
        scratch_dir / "state",
    ).catch_up()
    return output_table.read()


def _run_streaming_count(
    spark: SparkSession,
    data_dir: str,
    table: trends.ResultTable,
    *columns: str,
    country: str = TRACKED_COUNTRY,
) -> DataFrame:
    """Run a single sliding-window count over the topic, parsing only the event time and ``columns``."""
    group = create_stream_group(spark, data_dir, "post_topic")
    tagger = create_country_tagger(spark, data_dir) if "location" in columns else None
    counts = pre_aggregated_counts(
        group, _stream_topic_posts(spark, data_dir, *columns), tagger, country
    )[table]
    return run_to_table(
        group, table.name, table.stored_form(counts) if table.key else counts
    )


def _stream_topic_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    posts = decode_posts(captured_topic(data_dir).stream(spark), load_schema(), columns)
    return observe_times(posts.select("event_time", *columns))


def _build_trends_command(spark: SparkSession, data_dir: str) -> list[str]:
    settings = trend_settings(spark, data_dir)
    return [
        "trends",
        "--once",
        f"--capture={table_path(data_dir, 'post_topic')}",
        f"--gazetteer={table_path(data_dir, 'gazetteer')}",
        f"--state-partitions={settings.state_partitions}",
        *(["--rocksdb"] if settings.stream_settings == ROCKSDB_STATE else []),
    ]
