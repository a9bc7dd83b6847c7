"""Test window emission, late data handling, and streaming job shutdown and recovery."""

from __future__ import annotations

import logging
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from feedtide.jobs.signals import VolumeAlerts
from feedtide.jobs.trend_tables import (
    StoredOutput,
    TrendSettings,
    read_stored_counts,
    build_trend_job,
)
from feedtide.operators import trends
from feedtide.operators.parsing import decode_posts
from feedtide.operators.windows import Windows
from feedtide.plans import sql_statement, support
from feedtide.plans.streams import (
    stream_drop_redeliveries,
    stream_late_posts,
    stream_match_deletes,
)
from feedtide.plans.trend_tables import live_trend_service, trend_tables_restart
from feedtide.session import SHUFFLE_PARTITIONS, scoped_settings
from feedtide.sources.layout import load_schema
from feedtide.storage.results import FolderStore
from feedtide.streaming import stateful
from feedtide.streaming.group import ROCKSDB_STATE, StreamGroup
from feedtide.streaming.monitoring import total
from feedtide.streaming.sinks import parquet_sink, windows_sink
from feedtide.streaming.stateful import READER_QUERY_NAME
from tests.building import (
    SEVEN_POSTS,
    at,
    write_topic_file,
    to_utc_datetime,
    payload,
    make_post,
    write_tables,
)
from tests.comparing import assert_same_table, collect_rows, run_sql

SINGLE_PARTITION_SETTINGS = TrendSettings(state_partitions=1)
FIRST_WINDOW_ROWS = [
    ("hashtag_counts", at(10), "Peace", 1),
    ("hashtag_counts", at(10), "Ukraine", 3),
    ("hashtag_counts", at(10), "ukraine", 1),
    ("nationality_counts", at(10), "Poland", 1),
    ("nationality_counts", at(10), "Ukraine", 2),
    ("nationality_counts", at(10), "Unknown", 2),
    ("total_tweet_count", at(10), None, 5),
    ("ukrainian_hashtag_counts", at(10), "Peace", 1),
    ("ukrainian_hashtag_counts", at(10), "Ukraine", 3),
]


@pytest.fixture
def topic(tmp_path):
    return tmp_path / "topic"


def read_post_stream(spark, topic, *columns):
    return decode_posts(
        write_topic_file(topic, []).stream(spark), load_schema(), columns
    )


def read_sliding_window_counts(store):
    tables = {
        table: counts_df
        for table, counts_df in read_stored_counts(store).items()
        if table is not trends.PER_MINUTE
    }
    return collect_rows(
        trends.union_counts(tables), "result_table", "window_end", "label", "num"
    )


class FailingStore(FolderStore):
    """A store that simulates a database outage when the country counts are written."""

    def write(self, table, rows, mode="overwrite"):
        if table == trends.COUNTRIES.name:
            raise ConnectionError("the store is down")
        super().write(table, rows, mode)


@pytest.mark.parametrize("settings", [{}, ROCKSDB_STATE], ids=["heap", "rocksdb"])
def test_late_post_is_counted_only_in_open_windows(spark, folder, topic, settings):
    emitted = []
    counts_df = trends.post_counts(read_post_stream(spark, topic))
    group = StreamGroup(folder / "state", 1, settings)
    group.add(
        "totals",
        windows_sink(
            counts_df,
            lambda batch: emitted.extend(
                collect_rows(batch.counts, "window_end", "num")
            ),
        ),
    )

    def process_posts(*event_times):
        emitted.clear()
        write_topic_file(
            topic, [make_post(1, event_time) for event_time in event_times]
        )
        reports = group.catch_up()
        return {(end - at(0)) // 60: num for end, num in emitted}, total(
            reports, "totals", "late_rows_dropped"
        )

    assert process_posts(at(0, 10), at(0, 50), at(1, 10)) == ({}, 0)
    assert process_posts(at(13)) == ({1: 2, 2: 3, 3: 3}, 0)
    assert process_posts(at(0, 30), at(24, 59)) == (
        {**dict.fromkeys(range(4, 11), 4), 11: 1, 14: 1},
        3,
    )
    assert group.catch_up() == []


def test_dropped_late_posts_are_logged(spark, tmp_path, caplog):
    late_posts = [
        make_post(2, at(minute), received_at=to_utc_datetime(at(61)))
        for minute in (5, 5, 39, 40, 48, 49)
    ]
    with caplog.at_level(logging.INFO, "feedtide"):
        closed_windows_df = stream_late_posts(
            spark, write_tables(tmp_path, posts=[make_post(1, at(59)), *late_posts])
        )
    assert collect_rows(closed_windows_df) == []
    assert "2 posts came too late for some windows, and 3 for all" in caplog.text


def test_posts_without_hashtags_close_windows_and_evict_state(spark, folder, topic):
    counts_df = trends.hashtag_counts(read_post_stream(spark, topic, "hashtags"))
    group = StreamGroup(folder / "state", 1)
    group.add("hashtags", parquet_sink(counts_df, folder / "counts"))
    write_topic_file(
        topic,
        [
            make_post(1, at(0), hashtags=["a", "a", None]),
            make_post(2, at(20), hashtags=None),
        ],
    )
    assert group.catch_up()[-1].state_rows == 0
    assert collect_rows(
        spark.read.parquet(str(folder / "counts")), "hashtag", "num"
    ) == 10 * [(None, 1)] + 10 * [("a", 2)]


def test_deduplicates_across_batches_and_evicts_expired_ids(spark, folder, topic):
    counts_df = stateful.distinct_post_counts(read_post_stream(spark, topic, "post_id"))
    group = StreamGroup(folder / "state", 1)
    group.add("distinct", parquet_sink(counts_df, folder / "counts"))
    write_topic_file(topic, [make_post(1, at(0)), make_post(None, at(0))])
    group.catch_up()
    write_topic_file(
        topic,
        [
            make_post(1, at(0) + 0.5),
            make_post(1, at(0, 1)),
            make_post(None, at(0)),
            make_post(2, at(20)),
        ],
    )
    # Only the last post's ID remains in state, with one row per open window.
    assert group.catch_up()[-1].state_rows == 10
    assert collect_rows(spark.read.parquet(str(folder / "counts")), "num") == 10 * [
        (4,)
    ]


def test_distinct_post_and_author_counts_include_late_post_in_open_windows(
    spark, folder, topic, tagger
):
    distinct_group = StreamGroup(folder / "s1", 1)
    authors_group = StreamGroup(folder / "s2", 1)
    posts_df = read_post_stream(spark, topic, "post_id", "author_id", "location")
    distinct_group.add(
        "distinct",
        parquet_sink(stateful.distinct_post_counts(posts_df), folder / "distinct"),
    )
    authors_group.add(
        "authors",
        parquet_sink(
            stateful.window_authors(authors_group, posts_df, tagger), folder / "authors"
        ),
    )
    late_post = make_post(3, at(0, 30), author_id=3)
    duplicate_post = make_post(1, at(0))
    for batch in (
        [make_post(1, at(0)), make_post(2, at(12, 30))],
        [late_post, duplicate_post, make_post(4, at(20))],
    ):
        write_topic_file(topic, batch)
        distinct_group.catch_up()
        authors_group.catch_up()
    assert collect_rows(spark.read.parquet(str(folder / "distinct")), "num") == 2 * [
        (1,)
    ] + 8 * [(2,)]
    assert collect_rows(
        spark.read.parquet(str(folder / "authors")), "num", "authors"
    ) == 2 * [(1, 1)] + 8 * [(3, 2)]


def test_alert_levels_persist_across_restarts(spark, folder, topic, tagger):
    def restart_with_posts(*minutes):
        alerts = VolumeAlerts(folder / "alerts", threshold=2)
        group = StreamGroup(folder / "state", 1)
        group.add(
            "alerts",
            alerts.sink(
                tagger.tag(read_post_stream(spark, topic, "location")),
                Windows(60, 60, 0),
            ),
        )
        write_topic_file(
            topic, [make_post(1, at(minute), "Lviv") for minute in minutes]
        )
        group.catch_up()
        return collect_rows(alerts.read().drop("country"))

    expected_alerts = [(at(1), 1, "green", None), (at(2), 2, "red", "green")]
    assert restart_with_posts(0, 1, 1, 5) == expected_alerts
    assert restart_with_posts(5, 6, 7, 8) == [
        *expected_alerts,
        (at(7), 1, "green", "red"),
    ]


def test_job_stops_on_sink_failure_and_resumes_without_loss_or_duplicates(
    folder, topic, tagger
):
    def build_job(store):
        output = StoredOutput(store, folder / "history")
        return (
            build_trend_job(
                write_topic_file(topic, []),
                tagger,
                output,
                folder / "state",
                SINGLE_PARTITION_SETTINGS,
            ),
            output,
        )

    # The last two records are deliberately invalid.
    write_topic_file(
        topic, [*SEVEN_POSTS, b"oops", b'{"CreatedAt":9223372036854775807}']
    )
    with pytest.raises(StreamingQueryException, match="the store is down"):
        build_job(FailingStore(folder / "tables"))[0].serve(period=1)
    assert folder.spark.streams.active == []

    store = FolderStore(folder / "tables")
    resumed_job, output = build_job(store)
    resumed_job.catch_up()
    assert read_sliding_window_counts(store) == FIRST_WINDOW_ROWS
    emitted = collect_rows(
        trends.union_counts(output.histories()), "result_table", "window_end", "label"
    )
    assert (
        len(emitted) == len(set(emitted))
        and len({row[:2] for row in emitted}) == 4 * 10
    )

    write_topic_file(topic, [make_post(8, at(0), "Kyiv", ["TooLate"]), b"{}"])
    reports = resumed_job.catch_up()
    assert (
        total(reports, READER_QUERY_NAME, "rows_read"),
        total(reports, READER_QUERY_NAME, "rows_without_time"),
    ) == (2, 1)
    assert read_sliding_window_counts(store) == FIRST_WINDOW_ROWS
    assert (3, at(0), at(1)) in collect_rows(store.read(trends.PER_MINUTE.name))


def test_service_refreshes_tables_periodically(folder, topic, tagger):
    store = FolderStore(folder / "tables")
    job = build_trend_job(
        write_topic_file(topic, SEVEN_POSTS[:3]),
        tagger,
        StoredOutput(store),
        folder / "state",
        SINGLE_PARTITION_SETTINGS,
    )
    stop_event = threading.Event()

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not service_future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        service_future = pool.submit(job.serve, 1, stop_event)
        try:
            wait_for(lambda: store.read(trends.PER_MINUTE.name).count() == 2)
            write_topic_file(topic, SEVEN_POSTS[3:])
            wait_for(lambda: read_sliding_window_counts(store) == FIRST_WINDOW_ROWS)
            wait_for(
                lambda: (folder / "state" / f"{READER_QUERY_NAME}-rows").names() == []
            )
        finally:
            stop_event.set()
            service_future.result()
    assert folder.spark.streams.active == []


def test_first_service_refresh_processes_entire_backlog(spark, odd_dir):
    result_df = live_trend_service(spark, odd_dir).drop("within_period")
    assert_same_table(
        result_df.toArrow(), run_sql(sql_statement("trend_tables_job"), odd_dir)
    )


def test_state_store_settings_depend_on_backlog_size(spark, odd_dir, monkeypatch):
    assert support.trend_settings(spark, odd_dir) == TrendSettings(state_partitions=2)
    monkeypatch.setattr(support, "estimated_bytes", lambda df: 2**40)
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: "500"}):
        settings = support.trend_settings(spark, odd_dir)
    assert settings == TrendSettings(
        state_partitions=500, stream_settings=ROCKSDB_STATE
    )


def test_aggregation_state_partitions_scale_with_sqrt_of_backlog(
    spark, odd_dir, monkeypatch
):
    def get_num_partitions(megabytes):
        monkeypatch.setattr(support, "estimated_bytes", lambda df: megabytes * 2**20)
        return support.trend_settings(spark, odd_dir).state_partitions

    assert spark.sparkContext.defaultParallelism == 8
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: "500"}):
        assert [
            get_num_partitions(size) for size in (0, 16, 40, 400, 1_600, 40_000)
        ] == [2, 4, 8, 10, 20, 100]


def test_per_post_state_partitions_scale_with_sqrt_of_backlog(
    spark, odd_dir, monkeypatch
):
    def get_num_partitions(megabytes):
        monkeypatch.setattr(support, "estimated_bytes", lambda df: megabytes * 2**20)
        return support.state_partitions(spark, odd_dir, "posts", state_per_row=True)

    assert spark.sparkContext.defaultParallelism == 8
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: "500"}):
        assert [
            get_num_partitions(size) for size in (0, 16, 40, 200, 400, 1_600, 40_000)
        ] == [2, 4, 10, 32, 40, 80, 400]


@pytest.mark.parametrize(
    ("query", "partitions"),
    [
        (trend_tables_restart, 8),
        (stream_drop_redeliveries, 12),
        (stream_match_deletes, 12),
    ],
)
def test_only_per_post_state_is_partitioned_in_proportion_to_backlog(
    spark, odd_dir, monkeypatch, query, partitions
):
    original_catch_up = StreamGroup.catch_up
    groups = []
    monkeypatch.setattr(
        StreamGroup,
        "catch_up",
        lambda group: groups.append(group) or original_catch_up(group),
    )
    monkeypatch.setattr(support, "estimated_bytes", lambda df: 48 * 2**20)
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: "16"}):
        actual = query(spark, odd_dir).toArrow()
    assert_same_table(actual, run_sql(sql_statement(query.__name__), odd_dir))
    checkpoint_dir = groups[0].state
    operator_dirs = [
        checkpoint_dir / output / "state" / "0"
        for output in checkpoint_dir.names()
        if not output.startswith(READER_QUERY_NAME)
    ]
    assert {
        sum(name.isdigit() for name in operator_dir.names())
        for operator_dir in operator_dirs
    } == {partitions}


@pytest.mark.parametrize("query", [trend_tables_restart, stream_late_posts])
def test_longer_backlog_at_constant_rate_adds_no_state_partitions(
    spark, tmp_path, monkeypatch, query
):
    class PartitionCountCaptured(Exception):
        pass

    def capture_partition_count(group, state, state_partitions, settings):
        raise PartitionCountCaptured(state_partitions)

    def get_num_partitions(hours):
        posts = [make_post(hour, at(60 * hour)) for hour in range(hours)]
        records = [
            (post["post_id"], 0, post["received_at"], None, payload(post))
            for post in posts
        ]
        data_dir = write_tables(tmp_path / str(hours), posts=posts, post_topic=records)
        monkeypatch.setattr(support, "estimated_bytes", lambda df: hours * 400 * 2**20)
        with pytest.raises(PartitionCountCaptured) as exc_info:
            query(spark, data_dir)
        return exc_info.value.args[0]

    monkeypatch.setattr(StreamGroup, "__init__", capture_partition_count)
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: "500"}):
        assert [get_num_partitions(hours) for hours in (0, 1, 4, 25)] == [2, 10, 10, 10]


def test_stream_group_leaves_session_conf_unchanged(spark, folder, topic):
    original_conf = spark.conf.getAll
    group = StreamGroup(folder / "state", 1, stateful.SESSION_WINDOW_SETTINGS)
    group.add("posts", parquet_sink(read_post_stream(spark, topic), folder / "posts"))
    group.catch_up()
    assert spark.conf.getAll == original_conf
