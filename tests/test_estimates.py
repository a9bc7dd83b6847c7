"""Tests for approximate aggregation error bounds, using edge cases and enough rows to fill the sketches."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from feedtide.plans.hashtags import approx_hashtag_reach, approx_heavy_hashtags
from feedtide.plans.streams import approx_window_authors
from feedtide.plans.volume import approx_delay_quantiles
from tests.building import GAZETTEER, at, to_utc_datetime, make_post, write_tables
from tests.by_hand import get_author_id, resolve_country, get_hashtags, seconds_of
from tests.comparing import collect_rows
from tests.odd_feed import odd_tables


@pytest.fixture(scope="module")
def all_posts():
    rng = Random(8)
    generated_posts = []
    for post_id in range(20_000):
        event_time = at(rng.choice([-5, 5, 5, 5, 65]), rng.randrange(120))
        hashtags = [
            f"h{int(rng.paretovariate(0.5))}",
            *(f"rare{post_id}-{i}" for i in range(3)),
        ]
        received_at = to_utc_datetime(event_time + round(rng.lognormvariate(1, 2), 3))
        generated_posts.append(
            make_post(
                post_id,
                event_time,
                "Kyiv",
                hashtags,
                rng.randrange(15_000),
                received_at=received_at,
            )
        )
    return odd_tables()["posts"] + generated_posts


@pytest.fixture(scope="module")
def posts(all_posts):
    return [row for row in all_posts if seconds_of(row) is not None]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, all_posts):
    return write_tables(
        tmp_path_factory.mktemp("crowd"), posts=all_posts, gazetteer=GAZETTEER
    )


def assert_within_tolerance(estimate_exact_pairs):
    errors = [
        (abs(estimate - exact), exact) for estimate, exact in estimate_exact_pairs
    ]
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 1) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_heavy_hashtags(spark, data_dir, posts):
    exact_counts = Counter(
        (seconds_of(row) // 3600 * 3600, hashtag)
        for row in posts
        for hashtag in get_hashtags(row)
    )
    hourly_totals = Counter(hour for hour, _ in exact_counts.elements())
    actual = collect_rows(approx_heavy_hashtags(spark, data_dir))
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * hourly_totals[key[0]]
    } <= {row[:2] for row in actual}
    for hour, hashtag, estimate, total in actual:
        assert total == hourly_totals[hour]
        assert (
            abs(estimate - exact_counts[hour, hashtag])
            <= 0.005 * total
            <= exact_counts[hour, hashtag]
        )


def test_hashtag_reach(spark, data_dir, posts):
    author_ids = defaultdict(list)
    for row in (row for row in posts if get_author_id(row) is not None):
        for hashtag in get_hashtags(row):
            author_ids[hashtag, seconds_of(row) // 3600 * 3600].append(
                get_author_id(row)
            )
    actual = collect_rows(approx_hashtag_reach(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in author_ids.items()
    )

    hourly_pairs = []
    cumulative_pairs = []
    seen_authors = defaultdict(set)
    for hashtag, hour, _, estimate, cumulative_estimate in actual:
        seen_authors[hashtag].update(author_ids[hashtag, hour])
        hourly_pairs.append((estimate, len(set(author_ids[hashtag, hour]))))
        cumulative_pairs.append((cumulative_estimate, len(seen_authors[hashtag])))
    assert_within_tolerance(hourly_pairs)
    assert_within_tolerance(cumulative_pairs)


def test_window_authors(spark, data_dir, posts):
    last_window_start = max(map(seconds_of, posts)) - 1200
    locations = [(row["author"] or {}).get("Location") for row in posts]
    country_by_location = {
        location: resolve_country(location)[0] for location in set(locations)
    }
    author_ids = defaultdict(list)
    for row, location in zip(posts, locations):
        minute = seconds_of(row) // 60 * 60
        for start in range(minute - 540, min(minute, last_window_start) + 1, 60):
            author_ids[start, country_by_location[location]].append(get_author_id(row))
    actual = collect_rows(approx_window_authors(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in author_ids.items()
    )
    assert_within_tolerance(
        (estimate, len(set(author_ids[start, country]) - {None}))
        for start, country, _, estimate in actual
    )


def test_delay_quantiles(spark, data_dir, posts):
    delays_by_hour = defaultdict(list)
    for row in posts:
        received_ms = (row["received_at"] - to_utc_datetime(0)) // (
            to_utc_datetime(0.001) - to_utc_datetime(0)
        )
        delays_by_hour[received_ms // 3_600_000 * 3600].append(
            received_ms - row["created_at"]
        )
    actual = collect_rows(approx_delay_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == sorted(delays_by_hour)
    for hour, count, max_delay, late_count, *quantiles in actual:
        sorted_delays = sorted(delays_by_hour[hour])
        assert (count, max_delay, late_count) == (
            len(sorted_delays),
            sorted_delays[-1],
            sum(delay > 600_000 for delay in sorted_delays),
        )
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sorted_delays, delay) + 1
            max_rank = bisect_right(sorted_delays, delay)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
