"""CLI option groups and the helpers that build job inputs from the parsed arguments."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.time import HOUR, timestamp_literal
from feedtide.jobs.archive import read_archive
from feedtide.jobs.ingest import DELETE_TOPIC, POST_TOPIC
from feedtide.jobs.signals import RED_THRESHOLD
from feedtide.jobs.trend_tables import TrendSettings
from feedtide.operators.countries import TRACKED_COUNTRY, CountryTagger
from feedtide.operators.keywords import TRACKED_KEYWORDS
from feedtide.operators.panels import TOP_LIMIT
from feedtide.operators.windows import SLIDING, Windows
from feedtide.sources.layout import POST_SCHEMA_PATH
from feedtide.sources.tables import read_timed_posts, table_schema
from feedtide.sources.topics import CapturedTopic, FolderTopic, KafkaTopic
from feedtide.storage.files import SharedPath
from feedtide.storage.results import FolderStore, JdbcStore, ResultStore
from feedtide.streaming.group import ROCKSDB_STATE, TRIGGER_PERIOD, StreamGroup

PASSWORD_ENV_VAR = "FEEDTIDE_DB_PASSWORD"


@dataclass(frozen=True)
class Command:
    """A subcommand with its handler and option groups. The docstring of ``run`` is used as the help text."""

    name: str
    run: Callable[[SparkSession, Namespace], object]
    option_groups: Sequence[Callable[[ArgumentParser], None]]


class UsageError(ValueError):
    """Raised when CLI options are missing, invalid or conflicting."""


def _require_exactly_one(args: Namespace, *names: str) -> str:
    """Validate that exactly one of the options is set and return its name."""
    provided = [name for name in names if getattr(args, name)]
    if len(provided) != 1:
        flags = " or ".join(f"--{name.replace('_', '-')}" for name in names)
        raise UsageError(f"give {'just one of ' if provided else ''}{flags}")
    return provided[0]


def _require_option(args: Namespace, name: str) -> str:
    """Return the value of a conditionally required option, raising ``UsageError`` if it is missing."""
    return getattr(args, _require_exactly_one(args, name))


def _parse_key_value_pairs(pairs: Sequence[str] | None) -> dict[str, str]:
    """Parse the values of a repeatable ``KEY=VALUE`` option into a dict."""
    return {
        key: value for key, _, value in (pair.partition("=") for pair in pairs or ())
    }


def iso_time(text: str) -> int:
    """Parse an ISO timestamp into epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return int(parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).timestamp())


def read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    """Read an input table from the Parquet path in the option of the same name."""
    return spark.read.schema(table_schema(name)).parquet(_require_option(args, name))


def add_feed(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed-dir",
        required=True,
        help="data folder with the posts and delete_notices tables",
    )


def add_hour(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--hour",
        required=True,
        type=iso_time,
        help="start of the finished hour of arrivals to load",
    )


def filter_by_arrival_hour(df: DataFrame, args: Namespace) -> DataFrame:
    if args.hour % HOUR:
        raise UsageError("--hour must be the start of a UTC hour")
    arrival = F.col("received_at")
    return df.filter(
        (arrival >= timestamp_literal(args.hour))
        & (arrival < timestamp_literal(args.hour + HOUR))
    )


def add_broker(parser: ArgumentParser) -> None:
    parser.add_argument("--topic", default=POST_TOPIC, help="topic of the posts")
    parser.add_argument("--bootstrap-servers", help="Kafka brokers, as host:port")
    parser.add_argument(
        "--kafka-option",
        action="append",
        metavar="KEY=VALUE",
        help="further connector option",
    )
    parser.add_argument(
        "--topics-dir",
        help="folder with a subfolder of JSON lines per topic, in place of Kafka",
    )
    parser.add_argument(
        "--max-per-batch",
        type=int,
        help="most Kafka records, or files, in one micro-batch",
    )


def add_publishing(parser: ArgumentParser) -> None:
    add_feed(parser)
    add_broker(parser)
    parser.add_argument(
        "--keywords",
        nargs="+",
        default=TRACKED_KEYWORDS,
        help="keep posts with any of these",
    )
    parser.add_argument(
        "--delete-topic", default=DELETE_TOPIC, help="topic of the delete notices"
    )


def build_topic(args: Namespace, name: str) -> FolderTopic | KafkaTopic:
    if _require_exactly_one(args, "bootstrap_servers", "topics_dir") == "topics_dir":
        return FolderTopic(f"{args.topics_dir}/{name}", args.max_per_batch)
    return KafkaTopic(
        args.bootstrap_servers,
        name,
        args.max_per_batch,
        _parse_key_value_pairs(args.kafka_option),
    )


def add_source(parser: ArgumentParser) -> None:
    add_broker(parser)
    parser.add_argument(
        "--capture", help="Parquet capture of the topic, in place of Kafka"
    )


def build_source_topic(args: Namespace) -> CapturedTopic | FolderTopic | KafkaTopic:
    if (
        _require_exactly_one(args, "bootstrap_servers", "topics_dir", "capture")
        == "capture"
    ):
        return CapturedTopic(args.capture, args.max_per_batch)
    return build_topic(args, args.topic)


def add_layout(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--layout",
        default=POST_SCHEMA_PATH,
        help="layout file; a relative path starts in the package",
    )


def add_layout_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--write-layout",
        required=True,
        help="new file for the layout of the fields seen",
    )


def add_subscriptions(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tracked-keywords",
        required=True,
        help="Parquet table of topics and their keywords",
    )


def add_gazetteer(parser: ArgumentParser) -> None:
    parser.add_argument("--gazetteer", help="Parquet table of place names")


def build_tagger(spark: SparkSession, args: Namespace) -> CountryTagger:
    return CountryTagger(read_input_table(spark, args, "gazetteer"))


def add_gazetteer_changes(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--gazetteer-changes", required=True, help="Parquet table of pending edits"
    )


def add_live_gazetteer(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--live-gazetteer",
        required=True,
        help="folder that holds the editions of the gazetteer",
    )


def add_gazetteer_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--write-gazetteer", required=True, help="new folder for the merged gazetteer"
    )


def add_labels(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--location-labels",
        required=True,
        help="Parquet table of hand-labelled locations",
    )


def add_tagged_posts(parser: ArgumentParser) -> None:
    parser.add_argument("--archive-dir", help="archive of tagged posts")
    parser.add_argument(
        "--feed-dir", help="data folder with the posts table, in place of the archive"
    )
    add_gazetteer(parser)


def read_tagged_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    if _require_exactly_one(args, "archive_dir", "feed_dir") == "archive_dir":
        return read_archive(SharedPath(spark, args.archive_dir))
    return build_tagger(spark, args).tag(read_timed_posts(spark, args.feed_dir))


def add_windows(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window",
        type=int,
        default=SLIDING.size,
        help="length of a window, in seconds",
    )
    parser.add_argument(
        "--slide", type=int, default=SLIDING.slide, help="seconds between window starts"
    )
    parser.add_argument(
        "--delay",
        type=int,
        default=SLIDING.delay,
        help="seconds to wait for late posts",
    )


def windows(args: Namespace) -> Windows:
    try:
        return Windows(args.window, args.slide, args.delay)
    except ValueError as error:
        raise UsageError(str(error)) from error


def add_counts(parser: ArgumentParser) -> None:
    add_windows(parser)
    parser.add_argument(
        "--country",
        default=TRACKED_COUNTRY,
        help="country that has its own hashtag count",
    )


def add_state(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state-dir", help="shared folder for the job's progress; reuse it to resume"
    )


def state(spark: SparkSession, args: Namespace) -> SharedPath:
    return SharedPath(spark, _require_option(args, "state_dir"))


def add_window_state(parser: ArgumentParser) -> None:
    add_state(parser)
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of each count's state, fixed at first start",
    )
    parser.add_argument(
        "--rocksdb",
        action="store_true",
        help="keep open windows in RocksDB, not on the heap",
    )


def _get_state_store_config(args: Namespace) -> dict[str, str]:
    return ROCKSDB_STATE if args.rocksdb else {}


def build_stateful_group(
    spark: SparkSession, args: Namespace, settings: dict[str, str] | None = None
) -> StreamGroup:
    return StreamGroup(
        state(spark, args),
        args.state_partitions,
        _get_state_store_config(args) | (settings or {}),
    )


def build_trend_settings(args: Namespace) -> TrendSettings:
    return TrendSettings(
        args.layout,
        args.country,
        windows(args),
        args.state_partitions,
        _get_state_store_config(args),
    )


def add_trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--period",
        type=float,
        default=TRIGGER_PERIOD,
        help="seconds between micro-batches",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is there and stop"
    )


def run_streams(group: StreamGroup, args: Namespace) -> None:
    if args.once:
        group.catch_up()
    else:
        group.serve(args.period)


def add_store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--db-url", help="JDBC URL of the database that holds the result tables"
    )
    parser.add_argument(
        "--db-user",
        help=f"database user; the password is read from ${PASSWORD_ENV_VAR}",
    )
    parser.add_argument(
        "--db-option",
        action="append",
        metavar="KEY=VALUE",
        help="JDBC option, such as driver=CLASS",
    )
    parser.add_argument(
        "--db-connections",
        type=int,
        default=8,
        help="most connections for one read or write",
    )
    parser.add_argument(
        "--results-dir",
        help="folder that holds the result tables, in place of a database",
    )


def store(spark: SparkSession, args: Namespace) -> ResultStore:
    if _require_exactly_one(args, "db_url", "results_dir") == "results_dir":
        return FolderStore(SharedPath(spark, args.results_dir))
    password = os.environ.get(PASSWORD_ENV_VAR)
    return JdbcStore(
        spark,
        args.db_url,
        args.db_user,
        password,
        args.db_connections,
        _parse_key_value_pairs(args.db_option),
    )


def add_trend_outputs(parser: ArgumentParser) -> None:
    add_store(parser)
    parser.add_argument(
        "--history-dir", help="folder to append every closed window to as well"
    )
    parser.add_argument(
        "--dry-run",
        action="store_true",
        help="print the outputs; touch no table or saved state",
    )
    parser.add_argument(
        "--print-rows",
        type=int,
        default=20,
        help="rows to print per batch in a dry run",
    )


def add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output-dir", required=True, help="folder that the job keeps its result in"
    )


def output(spark: SparkSession, args: Namespace) -> SharedPath:
    return SharedPath(spark, args.output_dir)


def add_range(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=iso_time,
        help="ISO time that stands for now; UTC unless it has an offset",
    )
    parser.add_argument(
        "--range-from",
        type=iso_time,
        help="start of the series; else an hour before its end",
    )
    parser.add_argument("--range-to", type=iso_time, help="end of the series; else now")


def add_dates(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="UTC dates to replace; else all",
    )


def add_repair(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history-dir", required=True, help="history folder of the trends command"
    )
    parser.add_argument(
        "--since",
        type=iso_time,
        help="look only at windows that start at or after this ISO time",
    )


def add_limit(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--limit", type=int, default=TOP_LIMIT, help="hashtags to keep per window"
    )


def add_threshold(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=int,
        default=RED_THRESHOLD,
        help="posts per window that count as red",
    )
