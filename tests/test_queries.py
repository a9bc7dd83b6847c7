"""Test each query against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from feedtide.plans import catalog, has_sql, sql_statement
from tests.building import write_tables
from tests.comparing import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in catalog() if has_sql(name)]
# Together, these queries cover every code path for inputs too large to broadcast.
QUERIES_WITH_LOOKUPS = [
    "route_by_tracked_keywords",
    "trend_tables_job",
    "stream_country_counts",
    "stream_archive_posts",
    "country_hashtag_ranking",
    "ambiguous_locations",
    "misspelled_place_matches",
    "gazetteer_merge_retag",
    "request_range_totals",
    "headline_as_of_requests",
    "hashtag_counts_net",
    "hashtag_clusters",
    "reply_threads",
]
CASES = [
    *(("cramped", name) for name in QUERIES_WITH_LOOKUPS),
    *((tables, name) for tables in ("sample", "odd") for name in QUERIES_WITH_SQL),
    *(("empty", name) for name in catalog()),
]


def check(spark: SparkSession, data_dir: str, name: str) -> None:
    actual = catalog()[name](spark, data_dir).toArrow()
    if has_sql(name):
        assert_same_table(actual, run_sql(sql_statement(name), data_dir))
    else:
        assert actual.num_rows == 0


@pytest.fixture(scope="module")
def checks(
    request, spark, cramped_spark, samples, odd_dir, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since each spends most of its time in single-threaded query planning."""
    inputs = {
        "sample": (spark, str(samples / "sf0.001")),
        "odd": (spark, odd_dir),
        "cramped": (cramped_spark, odd_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    )
    cases = [(params["tables"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        (tables, name): pool.submit(check, *inputs[tables], name)
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_returns_expected_result(checks, tables, name):
    checks[tables, name].result()
