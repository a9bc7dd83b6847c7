"""Test how table maintenance jobs handle reruns, replays and invalid input."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedtide.jobs.backfill import backfill, check_totals, get_history_table
from feedtide.jobs.checks import DataQualityError
from feedtide.jobs.hashtag_history import HashtagHistory
from feedtide.jobs.post_store import PostStore
from feedtide.jobs.profiles import AuthorTable
from feedtide.jobs.reach import AuthorSketches
from feedtide.jobs.repair import CountryHistory
from feedtide.jobs.retag import TaggedPosts
from feedtide.operators import trends
from feedtide.operators.authors import extract_profiles
from feedtide.sources.tables import table_schema
from tests.building import (
    SEVEN_POSTS,
    at,
    make_df,
    to_utc_datetime,
    make_post,
    make_posts_df,
)
from tests.comparing import collect_rows

NEW_YEARS_EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)


def test_backfill_replaces_only_requested_dates(spark, folder, tagger):
    def backfill_and_get_totals(posts, dates=None):
        backfill(
            tagger.tag(make_posts_df(spark, posts)), get_history_table(folder), dates
        )
        totals_df = (
            get_history_table(folder)
            .read()
            .filter(F.col("result_table") == trends.TOTALS.name)
        )
        return dict(collect_rows(totals_df.groupBy("window_date").sum("num")))

    assert backfill_and_get_totals([make_post(1, at(3))]) == {
        NEW_YEARS_EVE: 6,
        NEW_YEAR: 4,
    }
    assert backfill_and_get_totals(2 * [make_post(1, at(3))], [NEW_YEARS_EVE]) == {
        NEW_YEARS_EVE: 12,
        NEW_YEAR: 4,
    }
    assert backfill_and_get_totals([], [NEW_YEAR]) == {NEW_YEARS_EVE: 12}


@pytest.mark.parametrize(
    "table",
    [trends.TOTALS, trends.PER_MINUTE, trends.COUNTRIES],
    ids=lambda table: table.name,
)
def test_inconsistent_totals_raise_data_quality_error(spark, tagger, table):
    counts = trends.trend_counts(
        trends.pre_aggregate(tagger.tag(make_posts_df(spark, SEVEN_POSTS)))
    )
    counts[table] = counts[table].filter("num != 2")
    with pytest.raises(DataQualityError):
        check_totals(trends.union_counts(counts))


def test_deleted_post_is_purged_from_disk_and_not_restored_by_redelivery(spark, folder):
    posts_df = make_posts_df(
        spark,
        [make_post(post_id, at(0), text=f"text {post_id}") for post_id in (1, 2, 3)],
    )
    store = PostStore(folder)
    store.add_posts(posts_df.filter("post_id < 3"), delivery=0)
    store.add_notices(
        make_df(
            spark,
            [(2, to_utc_datetime(at(5))), (3, to_utc_datetime(at(6)))],
            "post_id long, received_at timestamp",
        )
    )
    assert collect_rows(store.read(), "post_id", "status") == [
        (1, "live"),
        (2, "deleted"),
        (3, "unseen"),
    ]

    store.add_posts(posts_df, delivery=1)
    store.add_posts(posts_df, delivery=1)
    expected = [
        (1, "live", 2, "text 1"),
        (2, "deleted", 2, None),
        (3, "deleted", 1, None),
    ]
    assert (
        collect_rows(store.read(), "post_id", "status", "deliveries", "text")
        == expected
    )
    arrow_tables = [
        pq.ParquetFile(file).read() for file in Path(str(folder)).rglob("*.parquet")
    ]
    assert {text for table in arrow_tables for text in table["text"].to_pylist()} == {
        None,
        "text 1",
    }


def test_older_or_replayed_post_does_not_overwrite_profile(spark, folder, tagger):
    def upsert(post, batch_id):
        AuthorTable(folder, tagger).upsert(
            extract_profiles(make_posts_df(spark, [post])), batch_id
        )

    upsert(make_post(2, at(9), "Paris"), 0)
    for _ in range(2):
        upsert(make_post(1, at(1), "Lviv", received_at=to_utc_datetime(at(70))), 1)
    assert collect_rows(AuthorTable(folder, tagger).read()) == [
        (1, None, "Paris", None, "France", at(1), at(9), 2)
    ]


def test_repair_is_limited_to_time_range_and_never_decreases_counts(
    spark, folder, tagger
):
    on_time_posts = [make_post(1, at(0), "Lviv")]
    history = CountryHistory(folder)
    history.add_streamed(
        trends.country_counts(tagger.tag(make_posts_df(spark, on_time_posts)))
    )
    streamed_rows = collect_rows(history.read())
    with pytest.raises(DataQualityError, match="lacks posts"):
        history.repair(tagger.tag(make_posts_df(spark, [])), at(30))
    assert collect_rows(history.read()) == streamed_rows

    all_posts_df = tagger.tag(
        make_posts_df(
            spark,
            [*on_time_posts, make_post(2, at(0), "Kyiv"), make_post(3, at(0), "Paris")],
        )
    )
    corrections = [
        (at(0), "France", 0, 1, "insert"),
        (at(0), "Ukraine", 1, 2, "update"),
    ]
    assert (
        collect_rows(history.repair(all_posts_df, at(30), since=at(0))) == corrections
    )
    assert collect_rows(history.read())[:9] == streamed_rows[:9]


def create_post_at(minute: int) -> dict:
    """Create a post with a timestamp-derived ID, and an author and location unique to that minute."""
    return make_post(
        minute * 60_000 << 22, at(minute), f"village {minute}", ["a"], author_id=minute
    )


def count_rows_written(folder, write_fn) -> int:
    files_before = set(Path(str(folder)).rglob("*.parquet"))
    write_fn()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(str(folder)).rglob("*.parquet")) - files_before
    )


@pytest.fixture
def day_of_posts(spark):
    return make_posts_df(
        spark, [create_post_at(minute) for minute in range(0, 24 * 60, 10)]
    )


def test_late_post_writes_only_incremental_counts(spark, folder, tagger, day_of_posts):
    history = HashtagHistory(folder / "history")
    sketches = AuthorSketches(folder / "summaries")
    authors = AuthorTable(folder / "authors", tagger)

    def ingest_batch(posts_df, delivery_id):
        history.add_delivery(posts_df, delivery_id)
        sketches.add_posts(posts_df, delivery_id)
        authors.upsert(extract_profiles(posts_df), delivery_id)

    ingest_batch(day_of_posts, 0)
    assert (
        count_rows_written(
            folder, lambda: ingest_batch(make_posts_df(spark, [create_post_at(30)]), 1)
        )
        == 10 + 1 + 1
    )
    assert collect_rows(history.read().groupBy("num").count()) == [(1, 1430), (2, 10)]
    assert collect_rows(authors.read().groupBy("num").count()) == [(1, 143), (2, 1)]
    assert collect_rows(sketches.reach())[:2] == [
        ("a", at(0), 7, 6, 6),
        ("a", at(60), 6, 6, 12),
    ]


def test_delete_notice_rewrites_only_affected_hour(spark, folder, day_of_posts):
    store = PostStore(folder)
    store.add_posts(day_of_posts)
    notice_df = make_df(
        spark,
        [(create_post_at(30)["post_id"], to_utc_datetime(at(90)))],
        table_schema("delete_notices"),
    )
    assert count_rows_written(folder, lambda: store.add_notices(notice_df)) == 7
    assert collect_rows(store.read().groupBy("status").count()) == [
        ("deleted", 1),
        ("live", 143),
    ]


def test_gazetteer_change_rewrites_only_buckets_with_retagged_locations(
    spark, folder, tagger, day_of_posts
):
    tagged_posts = TaggedPosts(folder / "posts")
    tagged_posts.fill(day_of_posts.select("post_id", "location"), tagger)
    changes_df = make_df(
        spark,
        [(1, "upsert", "Village 30", "city", "Poland", 0)],
        table_schema("gazetteer_changes"),
    )
    assert (
        0
        < count_rows_written(
            folder / "posts",
            lambda: tagged_posts.apply_changes(
                tagger.gazetteer, changes_df, folder / "new"
            ),
        )
        < 20
    )
    tag_counts_df = tagged_posts.read().groupBy("country", "basis").count()
    assert collect_rows(tag_counts_df) == [
        ("Poland", "implied", 1),
        ("Unknown", "none", 143),
    ]
