"""Commands for auxiliary streams that run alongside the main job, each appending to its own table."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from feedtide.cli import options
from feedtide.cli.options import Command
from feedtide.jobs.rollout import LiveGazetteer, count_posts_by_live_country
from feedtide.jobs.signals import RankingHistory, VolumeAlerts
from feedtide.operators.parsing import decode_posts
from feedtide.operators.trends import minute_counts
from feedtide.sources.layout import load_schema
from feedtide.sources.tables import row_position, stream_posts, stream_table
from feedtide.storage.files import SharedPath
from feedtide.streaming import stateful
from feedtide.streaming.group import StreamGroup
from feedtide.streaming.monitoring import observe_times
from feedtide.streaming.sinks import parquet_sink


def _read_topic_posts(group: StreamGroup, args: Namespace, *columns: str) -> DataFrame:
    """Stream decoded posts from the topic, selecting ``event_time`` and the given columns."""
    posts = decode_posts(
        options.build_source_topic(args).stream(group.spark),
        load_schema(args.layout),
        columns,
    )
    return observe_times(posts.select("event_time", *columns))


def _run_append_stream(
    group: StreamGroup, args: Namespace, query_name: str, df: DataFrame
) -> None:
    group.add(query_name, parquet_sink(df, options.output(group.spark, args)))
    options.run_streams(group, args)


def _rankings(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's top hashtags to a table as each window closes."""
    rankings = RankingHistory(options.output(spark, args), args.limit)
    group = options.build_stateful_group(spark, args)
    group.add(
        "top_hashtags",
        rankings.sink(
            _read_topic_posts(group, args, "hashtags"), options.windows(args)
        ),
    )
    options.run_streams(group, args)


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert to a table whenever a country's post count on the topic crosses the threshold."""
    alerts = VolumeAlerts(options.output(spark, args), args.threshold)
    group = options.build_stateful_group(spark, args)
    posts = stateful.tag_stream(
        group,
        _read_topic_posts(group, args, "location"),
        options.build_tagger(spark, args),
    )
    group.add("volume_alerts", alerts.sink(posts, options.windows(args)))
    options.run_streams(group, args)


def _run_minutes(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's per-minute post counts to a table, using a one-minute watermark for late posts."""
    group = options.build_stateful_group(spark, args)
    _run_append_stream(
        group, args, "closed_minutes", minute_counts(_read_topic_posts(group, args))
    )


def _run_distinct_posts(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the topic's redelivered posts and append each closed window's post count to a table."""
    group = options.build_stateful_group(spark, args)
    counts = stateful.distinct_post_counts(
        _read_topic_posts(group, args, "post_id"), options.windows(args)
    )
    _run_append_stream(group, args, "distinct_totals", counts)


def _run_window_authors(spark: SparkSession, args: Namespace) -> None:
    """Append approximate distinct author counts per country and closed window to a table."""
    group = options.build_stateful_group(spark, args)
    posts = _read_topic_posts(group, args, "author_id", "location")
    author_counts = stateful.window_authors(
        group, posts, options.build_tagger(spark, args), options.windows(args)
    )
    _run_append_stream(group, args, "window_authors", author_counts)


def _run_countries(spark: SparkSession, args: Namespace) -> None:
    """Append post counts per country and closed window to a table, picking up live gazetteer updates."""
    gazetteer = LiveGazetteer(SharedPath(spark, args.live_gazetteer))
    gazetteer.start(options.read_input_table(spark, args, "gazetteer"))
    group = options.build_stateful_group(spark, args)
    counts = count_posts_by_live_country(
        group,
        _read_topic_posts(group, args, "location"),
        gazetteer,
        options.windows(args),
    )
    _run_append_stream(group, args, "countries", counts)


def _run_rollout(spark: SparkSession, args: Namespace) -> None:
    """Merge changes into the live gazetteer. A running countries command picks them up in its next micro-batch."""
    changes = options.read_input_table(spark, args, "gazetteer_changes")
    LiveGazetteer(SharedPath(spark, args.live_gazetteer)).publish(changes)


def _run_episodes(spark: SparkSession, args: Namespace) -> None:
    """Sessionize the topic's hashtag activity and append each session to a table after its inactivity gap."""
    group = options.build_stateful_group(spark, args, stateful.SESSION_WINDOW_SETTINGS)
    _run_append_stream(
        group,
        args,
        "episodes",
        stateful.sessionize_hashtags(_read_topic_posts(group, args, "hashtags")),
    )


def _run_withdrawals(spark: SparkSession, args: Namespace) -> None:
    """Match the feed's posts to delete notices and append those deleted shortly after arrival to a table."""
    posts = stream_posts(spark, args.feed_dir).withColumn("position", row_position())
    deleted_posts = stateful.match_deletes(
        posts, stream_table(spark, args.feed_dir, "delete_notices")
    )
    _run_append_stream(
        options.build_stateful_group(spark, args),
        args,
        "withdrawn_posts",
        deleted_posts,
    )


_APPEND_OPTIONS = (options.add_output, options.add_window_state, options.add_trigger)
_TOPIC_OPTIONS = (options.add_source, options.add_layout, *_APPEND_OPTIONS)
_WINDOWED_OPTIONS = (*_TOPIC_OPTIONS, options.add_windows)

COMMANDS = (
    Command("rankings", _rankings, (*_WINDOWED_OPTIONS, options.add_limit)),
    Command(
        "alerts",
        _alerts,
        (*_WINDOWED_OPTIONS, options.add_gazetteer, options.add_threshold),
    ),
    Command("minutes", _run_minutes, _TOPIC_OPTIONS),
    Command("distinct-posts", _run_distinct_posts, _WINDOWED_OPTIONS),
    Command(
        "window-authors",
        _run_window_authors,
        (*_WINDOWED_OPTIONS, options.add_gazetteer),
    ),
    Command(
        "countries",
        _run_countries,
        (*_WINDOWED_OPTIONS, options.add_gazetteer, options.add_live_gazetteer),
    ),
    Command(
        "roll-out",
        _run_rollout,
        (options.add_live_gazetteer, options.add_gazetteer_changes),
    ),
    Command("episodes", _run_episodes, _TOPIC_OPTIONS),
    Command("withdrawals", _run_withdrawals, (options.add_feed, *_APPEND_OPTIONS)),
)
