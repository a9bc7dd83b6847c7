"""Batch tests for the five trend aggregations and five dashboard panels on hand-verifiable data."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedtide.functions.time import timestamp_literal
from feedtide.operators import panels, trends
from feedtide.operators.windows import Windows
from feedtide.plans import dashboard
from feedtide.plans.hashtags import hashtag_spellings
from feedtide.sources.tables import read_posts
from tests.building import (
    GAZETTEER,
    SEVEN_POSTS,
    at,
    make_df,
    to_utc_datetime,
    make_post,
    make_posts_df,
    write_tables,
)
from tests.by_hand import get_hashtags, seconds_of
from tests.comparing import collect_rows
from tests.odd_feed import odd_tables


def get_first_window_rows(counts_df):
    return collect_rows(
        counts_df.filter(F.col("window_start") == timestamp_literal(at(0))).drop(
            "window_start", "window_end"
        )
    )


def test_trend_aggregations(spark, tagger):
    posts_df = tagger.tag(make_posts_df(spark, SEVEN_POSTS))
    totals = collect_rows(trends.post_counts(posts_df))
    assert (len(totals), sum(count for *_, count in totals)) == (30, 70)
    assert (at(0), at(10), 5) in totals
    minute_counts = collect_rows(trends.minute_counts(posts_df), "window_start", "num")
    assert minute_counts == [
        (at(0), 2),
        (at(1), 1),
        (at(5), 1),
        (at(9), 1),
        (at(10), 1),
        (at(20), 1),
    ]
    assert get_first_window_rows(trends.hashtag_counts(posts_df)) == [
        ("Peace", 1),
        ("Ukraine", 3),
        ("ukraine", 1),
    ]
    assert get_first_window_rows(trends.country_counts(posts_df)) == [
        ("Poland", 1),
        ("Ukraine", 2),
        ("Unknown", 2),
    ]
    assert get_first_window_rows(trends.country_hashtag_counts(posts_df)) == [
        ("Peace", 1),
        ("Ukraine", 3),
    ]
    assert get_first_window_rows(trends.country_hashtag_counts(posts_df, "Poland")) == [
        ("ukraine", 1)
    ]


def test_dashboard_panels(spark, tmp_path):
    data_dir = write_tables(tmp_path, posts=SEVEN_POSTS, gazetteer=GAZETTEER)
    now = at(20)
    assert collect_rows(dashboard.headline_count(spark, data_dir)) == [
        (now, at(0), at(10), 5)
    ]
    assert collect_rows(dashboard.minute_series(spark, data_dir))[:2] == [
        (at(0), 2),
        (at(1), 1),
    ]
    assert collect_rows(dashboard.top_countries(spark, data_dir)) == [
        (1, "Ukraine", 2),
        (2, "Unknown", 2),
        (3, "Poland", 1),
    ]
    ukraine_ranking = [(now, "Peace", 1, 2), (now, "Ukraine", 3, 1)]
    assert collect_rows(dashboard.hashtag_ranking(spark, data_dir)) == [
        *ukraine_ranking,
        (now, "ukraine", 1, 3),
    ]
    assert (
        collect_rows(dashboard.country_hashtag_ranking(spark, data_dir))
        == ukraine_ranking
    )


def test_panels_show_latest_non_empty_window_after_data_gap(spark, tmp_path):
    now = 4_102_444_799
    posts = [
        make_post(1, at(3, 30), "Lviv", [None]),
        make_post(2, at(15), "Paris", ["a"]),
        make_post(3, at(30)),
        make_post(4, now),
    ]
    data_dir = write_tables(tmp_path, posts=posts, gazetteer=GAZETTEER)
    assert collect_rows(dashboard.headline_count(spark, data_dir)) == [
        (now, at(30), at(40), 1)
    ]
    assert collect_rows(dashboard.hashtag_ranking(spark, data_dir)) == [
        (now, "a", 1, 1)
    ]
    assert collect_rows(dashboard.country_hashtag_ranking(spark, data_dir)) == [
        (now, None, 1, 1)
    ]


def test_headline_uses_latest_non_null_count(spark):
    series = [
        (to_utc_datetime(at(start)), to_utc_datetime(at(start + 10)), count)
        for start, count in [(1, 4), (2, None), (0, 9)]
    ]
    totals_df = make_df(
        spark, series, "window_start timestamp, window_end timestamp, num long"
    )
    assert collect_rows(panels.headline(totals_df, at(30))) == [
        (at(30), at(1), at(11), 4)
    ]


@pytest.mark.parametrize("windows", [Windows(90, 45, 0), Windows(3600, 1200, 60)])
def test_custom_window_durations(spark, odd_dir, tagger, windows):
    panes = [
        time // windows.slide
        for time in map(seconds_of, odd_tables()["posts"])
        if time is not None
    ]
    window_counts = Counter(
        (pane - offset) * windows.slide
        for pane in panes
        for offset in range(windows.overlap)
    )
    posts_df = tagger.tag(read_posts(spark, odd_dir))
    direct_counts = {
        trends.TOTALS: trends.post_counts(posts_df, windows),
        trends.PER_MINUTE: trends.minute_counts(posts_df),
        trends.HASHTAGS: trends.hashtag_counts(posts_df, windows),
        trends.COUNTRIES: trends.country_counts(posts_df, windows),
        trends.COUNTRY_HASHTAGS: trends.country_hashtag_counts(
            posts_df, "Unknown", windows
        ),
    }
    assert collect_rows(direct_counts[trends.TOTALS]) == sorted(
        (start, start + windows.size, count) for start, count in window_counts.items()
    )
    pre_aggregated_counts = trends.trend_counts(
        trends.pre_aggregate(posts_df, "Unknown", windows), "Unknown", windows
    )
    assert collect_rows(trends.union_counts(pre_aggregated_counts)) == collect_rows(
        trends.union_counts(direct_counts)
    )


@pytest.mark.parametrize(
    "lengths", [(60, 0, 0), (60, 120, 0), (100, 30, 0), (60, 60, -1)]
)
def test_rejects_invalid_window_durations(lengths):
    with pytest.raises(ValueError, match="multiple of the slide"):
        Windows(*lengths)


def test_hashtag_spellings_normalize_case_width_and_unicode_form(spark, odd_dir):
    spelling_counts = defaultdict(Counter)
    for row in odd_tables()["posts"]:
        for hashtag in get_hashtags(row):
            spelling_counts[unicodedata.normalize("NFKC", hashtag).lower()][
                hashtag
            ] += 1
    expected = [
        (
            normalized,
            counts.total(),
            len(counts),
            *min(counts.items(), key=lambda item: (-item[1], item[0])),
        )
        for normalized, counts in spelling_counts.items()
    ]
    assert len(spelling_counts["peace"]) == 3
    assert collect_rows(hashtag_spellings(spark, odd_dir)) == sorted(expected)
