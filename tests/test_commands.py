"""End-to-end tests that each CLI command's output matches the corresponding query."""

from __future__ import annotations

import json
import logging
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from feedtide import __main__ as command_line
from feedtide.cli.commands import JOB_COMMANDS, run_command
from feedtide.cli.options import PASSWORD_ENV_VAR, UsageError
from feedtide.jobs.backfill import get_history_table
from feedtide.jobs.hashtag_history import HashtagHistory
from feedtide.jobs.ingest import read_subscriptions
from feedtide.jobs.post_store import PostStore
from feedtide.jobs.profiles import AuthorTable
from feedtide.jobs.signals import RankingHistory, VolumeAlerts
from feedtide.operators.parsing import RECORD_POSITION
from feedtide.plans import sql_statement
from feedtide.plans.ingest import parse_posts
from feedtide.sources import topics
from feedtide.sources.tables import read_table
from feedtide.sources.topics import FolderTopic, KafkaTopic
from tests.building import (
    SEVEN_POSTS,
    at,
    write_topic_file,
    to_utc_datetime,
    payload,
    make_post,
    write_tables,
)
from tests.by_hand import seconds_of
from tests.comparing import assert_same_table, collect_rows, run_sql
from tests.odd_feed import odd_tables

HOURS = [
    "2023-12-31T23:00",
    "2024-01-01T02:00+02:00",
    "2024-01-01T01:00",
    "2024-01-01T02:00",
]


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a function that expands placeholders in a command line and runs it."""
    placeholders = {
        "tmp": tmp_path,
        "odd": odd_dir,
        "gazetteer": f"--gazetteer={odd_dir}/gazetteer.parquet",
        "capture": f"--capture={odd_dir}/post_topic.parquet",
    }
    return lambda line: run_command(
        spark, [arg.format(**placeholders) for arg in line.split()]
    )


@pytest.fixture
def assert_as_query(odd_dir):
    def assert_matches_query(df, query_name):
        expected = run_sql(sql_statement(query_name), odd_dir)
        assert_same_table(df.select(*expected.column_names).toArrow(), expected)

    return assert_matches_query


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def test_ingest_processes_only_new_files_on_restart(spark, run, tmp_path):
    def append_and_ingest(name, **tables):
        for file in Path(write_tables(tmp_path / name, **tables)).iterdir():
            (tmp_path / "feed" / file.name).mkdir(parents=True, exist_ok=True)
            file.rename(tmp_path / "feed" / file.name / f"{name}.parquet")
        run(
            "ingest --once --feed-dir={tmp}/feed --topics-dir={tmp} --topic=a --delete-topic=b --state-dir={tmp}/state"
        )
        topic_rows = (
            collect_rows(FolderTopic(str(tmp_path / topic)).read(spark), "payload")
            for topic in "ab"
        )
        return [[json.loads(body)["Id"] for (body,) in rows] for rows in topic_rows]

    assert append_and_ingest(
        "first", posts=[make_post(1, at(0)), make_post(2, at(0), text="other news")]
    ) == [[1], []]
    assert append_and_ingest(
        "second",
        posts=[make_post(3, at(1))],
        delete_notices=[(1, to_utc_datetime(at(2)))],
    ) == [[1, 3], [1]]


def test_trends_end_to_end_from_kafka_via_jdbc_to_dashboard(spark, run, monkeypatch):
    payloads = [payload(row) for row in SEVEN_POSTS]

    class FakeKafkaSource(DataSource):
        """Fake Kafka connector with the same options and schema that needs no broker."""

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def simpleStreamReader(self, schema):
            option_keys = (
                "kafka.bootstrap.servers",
                "subscribe",
                "startingOffsets",
                "kafka.client.id",
            )
            assert [self.options[key] for key in option_keys] == [
                "broker:9092",
                "posts",
                "earliest",
                "test",
            ]
            return FakeKafkaReader()

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(payloads)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            offsets = range(start["next"], end["next"])
            return iter(
                [
                    (None, payloads[offset], "posts", 0, offset, datetime(2024, 1, 1))
                    for offset in offsets
                ]
            )

    spark.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeKafkaSource.name())
    # The database runs in-process and uses dummy credentials.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    db_args = "--db-url=jdbc:derby:memory:dashboard;create=true --db-user=tester"
    kafka_args = "--bootstrap-servers=broker:9092 --topic=posts --kafka-option=kafka.client.id=test"
    run(
        f"trends --once {kafka_args} {db_args} {{gazetteer}} --state-dir={{tmp}} --state-partitions=1 --country=Germany"
    )

    range_args = "--range-from=2024-01-01T00:01 --range-to=2024-01-01T00:05"
    panels_df = run(f"dashboard {db_args} --as-of=2024-01-01T00:20 {range_args}")
    assert collect_rows(panels_df) == [
        ("hashtag_ranking", 1, at(20), "Ukraine", 3),
        ("hashtag_ranking", 2, at(20), "Peace", 1),
        ("hashtag_ranking", 3, at(20), "ukraine", 1),
        ("headline_count", 1, at(20), None, 5),
        ("minute_series", 1, at(1), None, 1),
        ("minute_series", 2, at(5), None, 1),
        ("top_countries", 1, at(20), "Ukraine", 2),
        ("top_countries", 2, at(20), "Unknown", 2),
        ("top_countries", 3, at(20), "Poland", 1),
    ]


@pytest.mark.parametrize(
    "line", ["dashboard", "trends --once {capture} {gazetteer} --state-dir={tmp}"]
)
def test_database_options_apply_to_reads_and_writes(run, line):
    with pytest.raises(Exception, match=r"ClassNotFoundException: no\.such\.Class"):
        run(
            f"{line} --db-url=jdbc:derby:memory:options;create=true --db-option=driver=no.such.Class"
        )


def test_kafka_options_limit_batch_size_and_are_omitted_from_repr():
    # The password is a dummy test value.
    topic = KafkaTopic(
        "broker:9092", "posts", 500, {"kafka.ssl.key.password": "made-up"}
    )
    assert (
        topic.read_options(16).items()
        >= {"maxOffsetsPerTrigger": "500", "minPartitions": "16"}.items()
    )
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "posts",
        **topic.options,
    }
    assert "made-up" not in repr(topic)


def test_dry_run_prints_untruncated_values_without_modifying_tables_or_state(
    run, tmp_path, capsys
):
    long_hashtag = "Long" * 20
    write_topic_file(
        tmp_path / "tweets",
        [make_post(1, at(0), "Lviv", [long_hashtag]), make_post(2, at(20), "Lviv")],
    )
    line = "trends --once --topics-dir={tmp} {gazetteer} --results-dir={tmp}/tables --state-dir={tmp}/state"
    run(line)
    files_before = read_file_contents(tmp_path)
    result = run(f"{line} --dry-run")
    assert [totals.num_rows for totals in result.totals.values()] == [10, 2, 10, 10, 10]
    assert capsys.readouterr().out.count(long_hashtag) == 20
    assert read_file_contents(tmp_path) == files_before


def test_repair_corrects_trend_history_from_archive(run, tmp_path):
    for posts in (
        [make_post(1, at(0), "Lviv"), make_post(2, at(11))],
        [make_post(3, at(0), "Kyiv")],
    ):
        write_topic_file(tmp_path / "tweets", posts)
        source_args = "--once --topics-dir={tmp} {gazetteer}"
        run(
            f"trends {source_args} --results-dir={{tmp}}/tables --history-dir={{tmp}}/history --state-dir={{tmp}}/s1"
        )
        run(
            f"archive {source_args} --output-dir={{tmp}}/archive --state-dir={{tmp}}/s2"
        )
    line = "repair --history-dir={tmp}/history --archive-dir={tmp}/archive --output-dir={tmp}/out --since=2023-12-31"
    assert collect_rows(run(line)) == [(at(-9), "Ukraine", 1, 2, "update")]
    assert collect_rows(run(line)) == []


def test_backfill_from_archive_by_date(run, folder, assert_as_query):
    run(
        "archive --once {capture} {gazetteer} --output-dir={tmp}/archive --state-dir={tmp}/state"
    )
    for dates in (
        "2023-12-31",
        "2024-01-01 2023-12-29 2023-12-30 1969-12-31 1970-01-01",
    ):
        run(
            f"backfill --archive-dir={{tmp}}/archive --output-dir={{tmp}}/history --dates {dates}"
        )
    assert_as_query(
        get_history_table(folder / "history").read(), "backfill_from_archive"
    )


def test_hourly_loads_are_order_independent_and_idempotent(
    run, folder, assert_as_query, caplog
):
    for hour in [*reversed(HOURS), HOURS[1]]:
        run(
            f"hashtag-history --feed-dir={{odd}} --output-dir={{tmp}}/hashtags --hour={hour}"
        )
        run(f"post-store --feed-dir={{odd}} --output-dir={{tmp}}/posts --hour={hour}")
    assert_as_query(
        HashtagHistory(folder / "hashtags").read(), "upsert_hashtag_history"
    )
    assert_as_query(PostStore(folder / "posts").read(), "apply_delete_notices")
    assert "may hold erased text" in caplog.text


def test_post_store_lists_all_superseded_directories_with_deleted_text(run, tmp_path):
    posts = [make_post(1, at(0), text="stays"), make_post(2, at(0), text="goes")]
    write_tables(
        tmp_path / "feed", posts=posts, delete_notices=[(2, to_utc_datetime(at(70)))]
    )
    line = (
        "post-store --feed-dir={tmp}/feed --output-dir={tmp}/store --hour=2024-01-01T"
    )
    assert collect_rows(run(f"{line}00:00")) == []
    superseded_dirs = [path for (path,) in collect_rows(run(f"{line}01:00"))]
    remaining_files = [
        file
        for file in (tmp_path / "store").rglob("*.parquet")
        if not any(map(file.is_relative_to, superseded_dirs))
    ]
    assert {
        text
        for file in remaining_files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    } == {None, "stays"}


def test_reach_deduplicates_authors_across_hours_and_late_posts(run, tmp_path):
    late_arrival = {"received_at": to_utc_datetime(at(70))}
    posts = [
        make_post(1, at(5), None, ["a"], author_id=1),
        make_post(2, at(65), None, ["a", "b"], author_id=1),
    ]
    posts += [
        make_post(3, at(6), None, ["a"], author_id=2, **late_arrival),
        make_post(4, at(-25 * 60), None, ["a"], author_id=3, **late_arrival),
    ]
    write_tables(tmp_path / "feed", posts=posts)
    line = "reach --feed-dir={tmp}/feed --output-dir={tmp}/summaries --hour=2024-01-01T"
    assert collect_rows(run(f"{line}00:00")) == [("a", 1, 1)]
    for _ in range(2):
        assert collect_rows(run(f"{line}01:00")) == [("a", 3, 2), ("b", 1, 1)]


def test_auxiliary_streams_on_replayed_dump(spark, run, folder, assert_as_query):
    run("dump --feed-dir={odd} --output-dir={tmp}/tweets")
    topic_commands = [
        "rankings",
        "alerts {gazetteer}",
        "minutes",
        "distinct-posts",
        "window-authors {gazetteer}",
        "episodes",
    ]
    lines = [
        *(f"{line} --topics-dir={{tmp}}" for line in topic_commands),
        "withdrawals --feed-dir={odd}",
    ]

    def run_once(line):
        name = line.split()[0]
        run(
            f"{line} --once --output-dir={{tmp}}/{name} --state-dir={{tmp}}/state/{name}"
        )

    def read_output(name):
        return spark.read.parquet(str(folder / name))

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_once, lines))
    assert_as_query(RankingHistory(folder / "rankings").read(), "stream_top_hashtags")
    assert_as_query(VolumeAlerts(folder / "alerts").read(), "stream_volume_alerts")
    assert_as_query(read_output("distinct-posts"), "stream_drop_redeliveries")
    assert_as_query(read_output("episodes"), "stream_hashtag_episodes")
    assert_as_query(read_output("withdrawals"), "stream_match_deletes")

    event_times = [
        time for time in map(seconds_of, odd_tables()["posts"]) if time is not None
    ]
    minute_counts = Counter(time // 60 * 60 for time in event_times)
    window_counts = Counter(
        minute - offset * 60
        for minute in minute_counts.elements()
        for offset in range(10)
    )
    assert dict(collect_rows(read_output("minutes"), "window_start", "num")) == {
        start: count
        for start, count in minute_counts.items()
        if start + 120 <= max(event_times)
    }
    assert dict(
        collect_rows(read_output("window-authors").groupBy("window_start").sum("num"))
    ) == {
        start: count
        for start, count in window_counts.items()
        if start + 1200 <= max(event_times)
    }


def test_routing_and_profiles(run, folder, tagger, assert_as_query):
    keywords_arg = "--tracked-keywords={odd}/tracked_keywords.parquet"
    run(
        f"route --once --feed-dir={{odd}} {keywords_arg} --output-dir={{tmp}}/routed --state-dir={{tmp}}/s1"
    )
    run(
        "profiles --once --feed-dir={odd} {gazetteer} --output-dir={tmp}/authors --state-dir={tmp}/s2"
    )
    assert_as_query(read_subscriptions(folder / "routed"), "route_by_tracked_keywords")
    assert len((folder / "routed").partition_values("output")) == 5
    assert_as_query(
        AuthorTable(folder / "authors", tagger).read(), "author_profiles_upsert"
    )


def test_parsed_table_has_all_schema_fields(spark, run, odd_dir, tmp_path):
    run("parse {capture} --output-dir={tmp}/by-command")
    parse_posts(spark, odd_dir, str(tmp_path / "by-query"))
    command_df, query_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("by-command", "by-query")
    )
    expected_dtypes = read_table(spark, odd_dir, "posts").drop("received_at").dtypes
    assert (
        command_df.drop(*RECORD_POSITION).dtypes == expected_dtypes
        and len(expected_dtypes) == 27
    )
    assert command_df.count() == len(odd_tables()["post_topic"])
    assert command_df.exceptAll(query_df).isEmpty()


def test_topic_data_quality_commands(run, assert_as_query, caplog):
    assert_as_query(run("audit {capture}"), "topic_offset_audit")
    assert_as_query(
        run("census {capture} --write-layout={tmp}/layout.json"), "payload_field_census"
    )
    line = "quarantine {capture} --layout={tmp}/layout.json --output-dir={tmp}/sorted --state-dir={tmp}/state"
    rejected_counts = dict(collect_rows(run(line)))
    assert (rejected_counts["empty"], rejected_counts["not_json_object"]) == (2, 8)
    with caplog.at_level(logging.INFO, "feedtide"):
        assert dict(collect_rows(run(line))) == rejected_counts
    assert "sorted 0 records" in caplog.text


def test_retag_is_idempotent(run, assert_as_query):
    line = "retag --feed-dir={odd} --output-dir={tmp}/posts --gazetteer-changes={odd}/gazetteer_changes.parquet"
    assert_as_query(
        run(f"{line} {{gazetteer}} --write-gazetteer={{tmp}}/second"),
        "gazetteer_merge_retag",
    )
    assert (
        collect_rows(
            run(f"{line} --gazetteer={{tmp}}/second --write-gazetteer={{tmp}}/third")
        )
        == []
    )


def test_gazetteer_rollout_preserves_open_window_state(spark, run, tmp_path):
    changes = [
        (1, "upsert", "Newtown", "city", "Poland", 0),
        (2, "upsert", "x" * 600, "city", "Poland", 0),
    ]
    write_tables(tmp_path / "edits", gazetteer_changes=changes)
    live_arg = "--live-gazetteer={tmp}/live"
    line = (
        "countries --once --topics-dir={tmp} {gazetteer} --output-dir={tmp}/counts --state-dir={tmp}/state "
        + live_arg
    )
    write_topic_file(
        tmp_path / "tweets",
        [make_post(1, at(0), "Newtown"), make_post(2, at(0), "Poland")],
    )
    run(line)
    run(
        f"roll-out {live_arg} --gazetteer-changes={{tmp}}/edits/gazetteer_changes.parquet"
    )
    write_topic_file(
        tmp_path / "tweets", [make_post(3, at(0), "Newtown"), make_post(4, at(11))]
    )
    run(line)
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    assert collect_rows(counts_df, "country", "num", "merged_num") == [
        ("Poland", 2, 1),
        ("Unknown", 1, 0),
    ]


def test_training_reports_model_and_rule_accuracy(run):
    report_df = run(
        "train-countries --location-labels={odd}/location_labels.parquet {gazetteer} --output-dir={tmp}"
    )
    assert report_df.columns == ["model_accuracy", "rule_accuracy"]
    assert all(0 <= accuracy <= 1 for accuracy in report_df.first())


def test_cli_saves_query_result(spark, odd_dir, tmp_path, monkeypatch, assert_as_query):
    monkeypatch.setattr(command_line, "open_session", lambda master: spark)
    command_line.main(
        [f"--save-to={tmp_path}/rows", "query", "feed_outages", f"--data-dir={odd_dir}"]
    )
    assert_as_query(spark.read.parquet(f"{tmp_path}/rows"), "feed_outages")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "trends --dry-run {gazetteer}",
            "give --bootstrap-servers or --topics-dir or --capture",
        ),
        ("trends --dry-run {capture}", "give --gazetteer"),
        ("trends --dry-run {capture} --slide=7", "multiple of the slide"),
        ("trends {capture} --results-dir={tmp}", "give --state-dir"),
        ("dashboard --results-dir={tmp} --db-url=jdbc:none", "just one of"),
        (
            "post-store --feed-dir={odd} --output-dir={tmp} --hour=2024-01-01T00:30",
            "start of a UTC hour",
        ),
    ],
)
def test_invalid_options_raise_usage_error(run, line, complaint):
    with pytest.raises(UsageError, match=complaint):
        run(line)


@pytest.mark.parametrize("command", JOB_COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        command_line.main([command.name, "--help"])
    assert command.run.__doc__.split()[0] in capsys.readouterr().out
