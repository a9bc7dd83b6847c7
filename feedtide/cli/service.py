"""Commands for the main pipeline, from feed ingestion to the dashboard."""

from __future__ import annotations

import time
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from feedtide.cli import options
from feedtide.cli.options import Command
from feedtide.jobs.dashboard import run_pipeline, build_panels
from feedtide.jobs.ingest import dump_feed, build_ingest_job, build_subscription_job
from feedtide.jobs.trend_tables import PrintedOutput, StoredOutput, build_trend_job
from feedtide.operators.keywords import KeywordRouter
from feedtide.sources.tables import read_table, stream_table
from feedtide.sources.topics import WritableTopic
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import create_scratch_folder


def _build_sources_and_topics(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, WritableTopic, WritableTopic]:
    return (
        stream_table(spark, args.feed_dir, "posts"),
        stream_table(spark, args.feed_dir, "delete_notices"),
        options.build_topic(args, args.topic),
        options.build_topic(args, args.delete_topic),
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish posts matching the tracked keywords, and all delete notices, to their topics."""
    options.run_streams(
        build_ingest_job(
            *_build_sources_and_topics(spark, args),
            options.state(spark, args),
            args.keywords,
        ),
        args,
    )


def _run_trends(spark: SparkSession, args: Namespace) -> StoredOutput | PrintedOutput:
    """Aggregate post, hashtag and country counts from the topic and update the five result tables."""
    if args.dry_run:
        output = PrintedOutput(args.print_rows)
        state_dir = create_scratch_folder(spark, "dry-run")
    else:
        history_dir = SharedPath(spark, args.history_dir) if args.history_dir else None
        output = StoredOutput(options.store(spark, args), history_dir)
        state_dir = options.state(spark, args)
    topic = options.build_source_topic(args)
    settings = options.build_trend_settings(args)
    options.run_streams(
        build_trend_job(
            topic, options.build_tagger(spark, args), output, state_dir, settings
        ),
        args,
    )
    return output


def _run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the five dashboard panels from the result tables."""
    as_of = int(time.time()) if args.as_of is None else args.as_of
    return build_panels(
        options.store(spark, args), as_of, args.range_from, args.range_to
    ).orderBy("row_no", "panel")


def _run_all_stages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the ingest, trends and dashboard stages once, in sequence."""
    trend_args = (
        options.build_tagger(spark, args),
        options.store(spark, args),
        options.state(spark, args),
    )
    panels = run_pipeline(
        *_build_sources_and_topics(spark, args),
        *trend_args,
        args.keywords,
        options.build_trend_settings(args),
    )
    return panels.orderBy("row_no", "panel")


def _run_route(spark: SparkSession, args: Namespace) -> None:
    """Route each post in the feed to every topic with a matching keyword or phrase."""
    router = KeywordRouter(options.read_input_table(spark, args, "tracked_keywords"))
    posts = stream_table(spark, args.feed_dir, "posts")
    options.run_streams(
        build_subscription_job(
            posts, router, options.output(spark, args), options.state(spark, args)
        ),
        args,
    )


def _run_dump(spark: SparkSession, args: Namespace) -> None:
    """Export the full feed as JSON Lines, which other commands can replay as a topic."""
    dump_feed(read_table(spark, args.feed_dir, "posts"), options.output(spark, args))


_STREAMING_OPTIONS = (options.add_state, options.add_trigger)
_COUNTING_OPTIONS = (
    options.add_layout,
    options.add_gazetteer,
    options.add_counts,
    options.add_window_state,
)

COMMANDS = (
    Command("ingest", _run_ingest, (options.add_publishing, *_STREAMING_OPTIONS)),
    Command(
        "trends",
        _run_trends,
        (
            options.add_source,
            *_COUNTING_OPTIONS,
            options.add_trend_outputs,
            options.add_trigger,
        ),
    ),
    Command("dashboard", _run_dashboard, (options.add_store, options.add_range)),
    Command(
        "all",
        _run_all_stages,
        (options.add_publishing, *_COUNTING_OPTIONS, options.add_store),
    ),
    Command(
        "route",
        _run_route,
        (
            options.add_feed,
            options.add_subscriptions,
            options.add_output,
            *_STREAMING_OPTIONS,
        ),
    ),
    Command("dump", _run_dump, (options.add_feed, options.add_output)),
)
