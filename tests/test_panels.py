"""Tests for dashboard panels with a user-selected as-of time or time range."""

from __future__ import annotations

from feedtide.plans import dashboard
from tests.building import GAZETTEER, SEVEN_POSTS, at, write_tables
from tests.comparing import collect_rows


def test_panels_respect_as_of_time_and_range(spark, tmp_path):
    data_dir = write_tables(tmp_path, posts=SEVEN_POSTS, gazetteer=GAZETTEER)
    assert collect_rows(dashboard.headline_count(spark, data_dir, at(11))) == [
        (at(11), at(-9), at(1), 2)
    ]
    assert collect_rows(dashboard.top_countries(spark, data_dir, at(11))) == [
        (1, "Ukraine", 2)
    ]
    for ranking_query in (dashboard.hashtag_ranking, dashboard.country_hashtag_ranking):
        assert collect_rows(
            ranking_query(spark, data_dir, as_of=at(11)), "value", "metric"
        ) == [("Peace", 1), ("Ukraine", 3)]
    assert collect_rows(dashboard.minute_series(spark, data_dir, at(1), at(5))) == [
        (at(1), 1),
        (at(5), 1),
    ]
