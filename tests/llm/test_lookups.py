"""Tests that lookups return the same rows with and without broadcasting."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedtide.llm.corpus import MAX_LOOKUP_BYTES_SETTING, LookupTable
from feedtide.session import scoped_settings
from tests.comparing import collect_rows


def test_broadcast_threshold_uses_uncompressed_size(spark):
    with scoped_settings(spark, {MAX_LOOKUP_BYTES_SETTING: "10000"}):
        assert LookupTable(spark.range(10)).is_small
        assert not LookupTable(
            spark.range(1).select(F.array(F.repeat(F.lit("a"), 20_000)).alias("values"))
        ).is_small


def test_large_lookup_prefilters_before_shuffle_without_losing_matches(cramped_spark):
    lookup = LookupTable(cramped_spark.range(0, 100_000, 100))
    df = cramped_spark.range(100_000).select(F.col("id").cast("int"))
    assert 1_000 <= lookup._screened(df, ["id"]).count() < 3_000
    assert collect_rows(lookup.pick(df, ["id"])) == collect_rows(lookup.rows)
    assert collect_rows(lookup.counts_in(df.union(df), "id")) == [
        (key, 2) for key in range(0, 100_000, 100)
    ]
