"""Test scalability: skewed joins, range-partitioned ordering, scan pruning and task retries."""

from __future__ import annotations

import re
from itertools import accumulate
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedtide.jobs.hashtag_history import HashtagHistory
from feedtide.operators import trends
from feedtide.operators.ordered import (
    with_preceding_max,
    rank_all,
    with_preceding_sum,
    with_range_blocks,
)
from feedtide.operators.skew import lookup_join
from feedtide.plans import catalog
from feedtide.session import scoped_settings
from feedtide.sources.tables import read_posts
from feedtide.storage.scratch import MaterializedFrame
from tests.building import make_df
from tests.comparing import collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{name}", plan, re.MULTILINE))


def create_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 != 1, F.col("id"))
    return spark.range(0, 6000, numPartitions=32).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(cramped_spark, how):
    skewed_df = create_skewed_df(cramped_spark)
    lookup_df = make_df(
        cramped_spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
        "key int, label string",
    )
    assert collect_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_rows(skewed_df.join(lookup_df, "key", how))


def test_skew_join_splits_hot_key_across_partitions(cramped_spark):
    with scoped_settings(cramped_spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            create_skewed_df(cramped_spark),
            cramped_spark.range(6000).toDF("key"),
            ["key"],
            "left",
        )
        partition_sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 6000 / 8


def test_running_aggregates_and_ranks_are_correct_across_range_blocks(cramped_spark):
    rng = Random(11)
    values = [rng.choice([None, rng.randrange(-50, 50 + i)]) for i in range(300)]
    df = make_df(
        cramped_spark,
        rng.sample(list(enumerate(values)), 300),
        "place long, value long",
    )
    expected_sums = accumulate((value or 0 for value in values), initial=0)
    expected_maxes = [
        max((value for value in values[:i] if value is not None), default=None)
        for i in range(300)
    ]
    with scoped_settings(cramped_spark, {"spark.sql.shuffle.partitions": "7"}):
        blocks_df = with_range_blocks(df, ["place"])
        assert blocks_df.select("block").distinct().count() == 7
        running_df = with_preceding_max(
            with_preceding_sum(blocks_df, "sum", F.col("value"), ["place"]),
            "max",
            F.col("value"),
            ["place"],
        )
        assert collect_rows(running_df, "place", "sum", "max") == list(
            zip(range(300), expected_sums, expected_maxes)
        )
        assert collect_rows(rank_all(df, [F.desc("place")]), "place", "rank_no") == [
            (n, 300 - n) for n in range(300)
        ]
        ranked_by_parity_df = rank_all(
            df.withColumn("half", F.col("place") % 2), ["place"], ["half"]
        )
        assert collect_rows(ranked_by_parity_df, "place", "rank_no") == [
            (n, n // 2 + 1) for n in range(300)
        ]


@pytest.mark.parametrize(
    "name", ["keyword_filter", "country_lookup", "parse_with_layout_file"]
)
def test_row_level_queries_do_not_shuffle(spark, odd_dir, plan_of, name):
    assert count_operators(plan_of(catalog()[name](spark, odd_dir)), "Exchange") == 0


@pytest.mark.parametrize(
    "name",
    [
        "keyword_filter",
        "parse_with_layout_file",
        "rising_hashtags",
        "country_lookup_by_join",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(catalog()[name](spark, odd_dir))
    assert [
        count_operators(plan, operator)
        for operator in ("Python", "Cartesian", "NestedLoop")
    ] == [0, 0, 0]


def test_rows_exploded_into_sliding_windows_are_not_shuffled(spark, odd_dir, plan_of):
    plan = plan_of(trends.hashtag_counts(read_posts(spark, odd_dir)))
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_country_filter_does_not_evaluate_tagging_udf_twice(
    spark, odd_dir, tagger, plan_of
):
    posts_df = tagger.tag(read_posts(spark, odd_dir))
    assert (
        count_operators(
            plan_of(posts_df.filter("country != 'Unknown'").select("country", "basis")),
            "Python",
        )
        == 1
    )


def test_hashtag_count_scan_is_pruned_to_required_fields(spark, odd_dir, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)",
        plan_of(catalog()["hashtag_counts_all_countries"](spark, odd_dir)),
    )
    assert re.findall(r"(\w+):(?:bigint|string)", read_schema) == [
        "created_at",
        "Location",
        "Text",
    ]


def test_time_range_filter_is_pushed_down(spark, odd_dir, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(catalog()["minute_series"](spark, odd_dir))
    )
    assert "GreaterThanOrEqual(created_at,17040" in pushed_filters


def test_task_retries_do_not_change_results(spark, odd_dir, folder):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    posts_df = read_posts(spark, odd_dir).select("event_time", "hashtags")
    flaky_df = posts_df.mapInArrow(fail_on_first_attempt, posts_df.schema)
    materialized = MaterializedFrame(flaky_df)
    assert materialized.count == materialized.rows.count() == posts_df.count()

    history = HashtagHistory(folder)
    history.add_delivery(flaky_df, 0)
    columns = ("window_start", "hashtag", "num")
    assert collect_rows(history.read(), *columns) == collect_rows(
        trends.hashtag_counts(posts_df), *columns
    )
