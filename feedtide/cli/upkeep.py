"""Maintenance commands for validating the topic and for building, updating and repairing stored tables."""

from __future__ import annotations

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.cli import options
from feedtide.cli.options import Command
from feedtide.functions.time import DAY, HOUR, timestamp_literal
from feedtide.jobs.archive import build_archive_job
from feedtide.jobs.backfill import backfill, get_history_table
from feedtide.jobs.census import profile_payload_schema
from feedtide.jobs.hashtag_history import HashtagHistory
from feedtide.jobs.ingest import write_typed_posts
from feedtide.jobs.post_store import PostStore
from feedtide.jobs.profiles import AuthorTable
from feedtide.jobs.quarantine import Quarantine
from feedtide.jobs.reach import AuthorSketches
from feedtide.jobs.repair import CountryHistory
from feedtide.jobs.retag import TaggedPosts
from feedtide.jobs.trend_tables import get_closed_window_log
from feedtide.models.country_model import CountryModel, accuracy_metrics
from feedtide.operators.authors import extract_profiles
from feedtide.operators.topic_health import audit_offsets
from feedtide.operators.trends import COUNTRIES
from feedtide.sources.tables import (
    read_posts,
    read_table,
    read_timed_posts,
    stream_posts,
)
from feedtide.storage.files import SharedPath
from feedtide.streaming.group import StreamGroup

log = logging.getLogger(__name__)


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Parse the topic's posts, tag them by country, and archive them partitioned by event date and hour."""
    topic = options.build_source_topic(args)
    tagger = options.build_tagger(spark, args)
    job = build_archive_job(
        topic,
        tagger,
        options.output(spark, args),
        options.state(spark, args),
        args.layout,
    )
    options.run_streams(job, args)


def _run_parse(spark: SparkSession, args: Namespace) -> None:
    """Parse all topic records with the full schema and write them to a new typed table."""
    write_typed_posts(
        options.build_source_topic(args).read(spark),
        options.output(spark, args),
        args.layout,
    )


def _run_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split new topic records into accepted and rejected sets, and count rejections by reason."""
    topic = options.build_source_topic(args)
    quarantine = Quarantine(
        topic, options.output(spark, args), options.state(spark, args), args.layout
    )
    quarantine.catch_up()
    return quarantine.rejected().groupBy("reason").count()


def _run_census(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the topic's payload fields, newest first, and write the inferred schema to a file."""
    field_stats = profile_payload_schema(
        options.build_source_topic(args).read(spark),
        SharedPath(spark, args.write_layout),
    )
    return field_stats.orderBy(F.desc("first_received_at"), "path", "json_type")


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each partition's offset range, offset gaps and redelivered records."""
    if args.topics_dir:
        raise options.UsageError("a folder of JSON lines has no offsets to audit")
    return audit_offsets(options.build_source_topic(args).read(spark)).orderBy(
        "partition_no"
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the history of the five trend aggregates from stored posts."""
    history = get_history_table(options.output(spark, args))
    backfill(
        options.read_tagged_posts(spark, args),
        history,
        args.dates,
        args.country,
        options.windows(args),
    )


def _run_repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a corrected copy of the streamed country counts that includes posts dropped as late."""
    windows = options.windows(args)
    streamed_counts = get_closed_window_log(
        SharedPath(spark, args.history_dir), COUNTRIES
    ).read()
    if args.since is not None:
        streamed_counts = streamed_counts.filter(
            F.col("window_start") >= timestamp_literal(args.since)
        )
    history = CountryHistory(options.output(spark, args), windows)
    history.add_streamed(streamed_counts)
    as_of = streamed_counts.agg(
        F.unix_seconds(F.max("window_end")) + windows.delay
    ).first()[0]
    return history.repair(options.read_tagged_posts(spark, args), as_of, args.since)


def _run_hashtag_history(spark: SparkSession, args: Namespace) -> None:
    """Idempotently merge one arrival hour of posts into the stored sliding-window hashtag counts."""
    history = HashtagHistory(options.output(spark, args), options.windows(args))
    if not history.add_delivery(
        options.filter_by_arrival_hour(read_posts(spark, args.feed_dir), args),
        args.hour,
    ):
        log.info("this hour had been added before")


def _run_reach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add one arrival hour to the stored author sketches and rank hashtags by distinct authors over the last day."""
    sketches = AuthorSketches(options.output(spark, args))
    sketches.add_posts(
        options.filter_by_arrival_hour(read_timed_posts(spark, args.feed_dir), args),
        args.hour,
    )
    last_day = sketches.reach(args.hour + HOUR - DAY).filter(
        F.col("hour_start") <= timestamp_literal(args.hour)
    )
    agg_exprs = (
        F.sum("num").alias("num"),
        F.max_by("authors_so_far", "hour_start").alias("authors"),
    )
    return (
        last_day.groupBy("hashtag")
        .agg(*agg_exprs)
        .orderBy(F.desc("authors"), "hashtag")
    )


def _run_post_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one hour of posts and delete notices into the post store, and list superseded directories to clean up."""
    store = PostStore(options.output(spark, args))
    posts, notices = (
        read_table(spark, args.feed_dir, table) for table in ("posts", "delete_notices")
    )
    store.add(
        options.filter_by_arrival_hour(posts, args),
        options.filter_by_arrival_hour(notices, args),
        args.hour,
    )
    superseded = [str(folder) for folder in store.table.unused_folders()]
    if superseded:
        log.warning(
            "earlier runs left %d folders, which are no longer read but may hold erased text",
            len(superseded),
        )
    return spark.tvf.explode(F.lit(superseded).cast("array<string>")).toDF(
        "superseded_folder"
    )


def _run_profiles(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table with the latest profile and country for each author in the feed."""
    authors = AuthorTable(
        options.output(spark, args), options.build_tagger(spark, args)
    )
    group = StreamGroup(options.state(spark, args))
    group.add(
        "authors", authors.sink(extract_profiles(stream_posts(spark, args.feed_dir)))
    )
    options.run_streams(group, args)


def _run_retag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge changes into the gazetteer and retag stored posts. The first run populates the table from the feed."""
    tagged_posts = TaggedPosts(options.output(spark, args))
    tagger = options.build_tagger(spark, args)
    if not tagged_posts.exists():
        tagged_posts.fill(
            read_posts(spark, args.feed_dir).select("post_id", "location"), tagger
        )
    changes = options.read_input_table(spark, args, "gazetteer_changes")
    return tagged_posts.apply_changes(
        tagger.gazetteer, changes, SharedPath(spark, args.write_gazetteer)
    )


def _run_train_countries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the country model, and report its held-out accuracy against the gazetteer baseline."""
    labels = options.read_input_table(spark, args, "location_labels")
    model = CountryModel(options.output(spark, args), options.build_tagger(spark, args))
    model.train(labels.filter(~F.col("held_out")))
    metrics = (metric.alias(name) for name, metric in accuracy_metrics().items())
    return model.predict(labels.filter("held_out")).agg(*metrics)


_TOPIC_OPTIONS = (
    options.add_source,
    options.add_layout,
    options.add_output,
    options.add_state,
)
_TAGGED_POSTS_OPTIONS = (options.add_tagged_posts, options.add_output)
_FEED_OPTIONS = (options.add_feed, options.add_output)
_GAZETTEER_EDIT_OPTIONS = (
    options.add_gazetteer,
    options.add_gazetteer_changes,
    options.add_gazetteer_output,
)

COMMANDS = (
    Command(
        "archive",
        _run_archive,
        (*_TOPIC_OPTIONS, options.add_gazetteer, options.add_trigger),
    ),
    Command(
        "parse",
        _run_parse,
        (options.add_source, options.add_layout, options.add_output),
    ),
    Command("quarantine", _run_quarantine, _TOPIC_OPTIONS),
    Command("census", _run_census, (options.add_source, options.add_layout_output)),
    Command("audit", _run_audit, (options.add_source,)),
    Command(
        "backfill",
        _run_backfill,
        (*_TAGGED_POSTS_OPTIONS, options.add_dates, options.add_counts),
    ),
    Command(
        "repair",
        _run_repair,
        (*_TAGGED_POSTS_OPTIONS, options.add_repair, options.add_windows),
    ),
    Command(
        "hashtag-history",
        _run_hashtag_history,
        (*_FEED_OPTIONS, options.add_hour, options.add_windows),
    ),
    Command("reach", _run_reach, (*_FEED_OPTIONS, options.add_hour)),
    Command("post-store", _run_post_store, (*_FEED_OPTIONS, options.add_hour)),
    Command(
        "profiles",
        _run_profiles,
        (*_FEED_OPTIONS, options.add_gazetteer, options.add_state, options.add_trigger),
    ),
    Command("retag", _run_retag, (*_FEED_OPTIONS, *_GAZETTEER_EDIT_OPTIONS)),
    Command(
        "train-countries",
        _run_train_countries,
        (options.add_labels, options.add_gazetteer, options.add_output),
    ),
)
