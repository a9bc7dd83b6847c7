"""Tests for schema profiling on synthetic payloads with many fields, deep nesting or very long integers."""

from __future__ import annotations

import json

import pytest

from feedtide.jobs.census import profile_payload_schema
from feedtide.sources.layout import load_schema
from tests.comparing import collect_rows
from tests.test_parsing import records


def test_infers_all_fields_or_raises_above_max_fields(spark, folder):
    wide_payload = json.dumps({f"key{i}": 1 for i in range(10_050)}).encode()
    topic_df = records(spark, [wide_payload, wide_payload, b'{"EditCount":1}'])
    assert profile_payload_schema(topic_df, folder / "layout.json").count() == 10_051
    schema = load_schema(f"file:{folder}/layout.json")
    assert len(schema) == 10_051 and "EditCount" in schema.names
    with pytest.raises(ValueError, match="more than 10050 fields"):
        profile_payload_schema(topic_df, folder / "other.json", max_fields=10_050)


def test_profiles_deeply_nested_arrays_and_long_integers(spark, folder):
    payloads = [
        b'{"deep":%b1%b}' % (b"[" * 1_200, b"]" * 1_200),
        b'{"long":%b}' % (b"7" * 5_000),
    ]
    profile_df = profile_payload_schema(
        records(spark, 2 * payloads), folder / "layout.json"
    )
    array_rows = [("deep" + "[]" * depth, "array", 2) for depth in range(1_200)]
    expected = [
        *array_rows,
        ("deep" + "[]" * 1_200, "integer", 2),
        ("long", "integer", 2),
    ]
    assert collect_rows(profile_df, "path", "json_type", "records") == expected
    assert load_schema(f"file:{folder}/layout.json").names == ["deep", "long"]


def test_raises_when_payload_is_too_deeply_nested_to_decode(spark, folder):
    nested_payload = b'{"deep":%b%b}' % (b"[" * 1_000_000, b"]" * 1_000_000)
    with pytest.raises(Exception, match="nested too deeply"):
        profile_payload_schema(records(spark, [nested_payload]), folder / "layout.json")
