"""Test payload parsing against Python's JSON parser. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from feedtide.functions.time import event_time
from feedtide.jobs.census import profile_payload_schema
from feedtide.jobs.ingest import dump_feed, load_feed
from feedtide.operators.parsing import (
    decode_feed,
    encode_feed,
    rejection_reason,
    with_parsed_record,
)
from feedtide.plans.ingest import parse_with_layout_file
from feedtide.sources.layout import SchemaError, load_schema, prune_schema
from feedtide.sources.tables import read_table, table_schema
from feedtide.sources.topics import FolderTopic
from tests.building import make_df, to_utc_datetime
from tests.comparing import assert_same_table, collect_rows

SCHEMA = "Id long, Text string, Flag boolean, User struct<Id: long, At: double>, Tags array<struct<Text: string>>"
VALID_PAYLOAD = '{"Id":7,"Skipped":[{"a":"]}"}],"Text":"é\\n\\"","User":{"Id":8,"At":1.5},"Tags":[{"Text":"a"}],"Flag":true}'
JSON_VALUES = [
    "null",
    "true",
    "1",
    "-0",
    "2.5",
    "1e2",
    str(2**63),
    '""',
    '"3"',
    '"NaN"',
    '"a,\\"Id\\":1"',
    "[]",
    "{}",
]


def records(spark, payloads):
    rows = [
        (0, offset, to_utc_datetime(offset), None, payload)
        for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, table_schema("post_topic"))


def parse_json_object(payload: bytes | None) -> dict | None:
    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def agrees(parsed: object, value: object, data_type: DataType) -> bool:
    """Return whether a parsed field matches the reference JSON value for the given Spark type."""
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return parsed is not None and all(
            agrees(parsed[f.name], value.get(f.name), f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        same_length = parsed is not None and len(parsed) == len(value)
        return same_length and all(
            agrees(*pair, data_type.elementType) for pair in zip(parsed, value)
        )
    if data_type == StringType() and value is not None:
        return (
            parsed == value
            if isinstance(value, str)
            else parsed is not None and json.loads(parsed) == value
        )
    type_matches = {
        LongType(): type(value) is int and -(2**63) <= value < 2**63,
        DoubleType(): type(value) in (int, float),
        BooleanType(): type(value) is bool,
    }
    return parsed == (value if type_matches.get(data_type) else None)


def assert_parsing_matches_reference(spark, payloads):
    schema = StructType.fromDDL(SCHEMA)
    parsed = (
        with_parsed_record(records(spark, payloads), schema)
        .select("payload", "record")
        .toArrow()
        .to_pylist()
    )
    assert len(parsed) == len(payloads)
    assert [
        row
        for row in parsed
        if not agrees(row["record"], parse_json_object(row["payload"]), schema)
    ] == []


def generate_random_json(rng: Random, depth: int, kinds: str = "ooavvv") -> str:
    """Generate JSON with the schema's keys at arbitrary positions, possibly duplicated, and values of any type."""
    kind = rng.choice(kinds) if depth else "v"
    if kind == "v":
        return rng.choice(JSON_VALUES)
    members = [generate_random_json(rng, depth - 1) for _ in range(rng.randrange(5))]
    if kind == "a":
        return f"[{','.join(members)}]"
    keys = rng.choices(
        ["Id", "Text", "Flag", "User", "At", "Tags", "id"], k=len(members)
    )
    return (
        "{"
        + ", ".join(f'"{key}" :{member}' for key, member in zip(keys, members))
        + "}"
    )


def test_parses_only_a_single_complete_json_object(spark):
    valid = VALID_PAYLOAD.encode()
    suffixes = [
        b"",
        b" \r\n",
        b"}",
        b"]",
        b",",
        b" x",
        b"{}",
        b",{}",
        b"]}",
        b'],"complete":true}',
        b'],"more":[1',
    ]
    non_objects = [
        None,
        b"",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"[" + valid + b"]",
        b"\xef\xbb\xbf" + valid,
    ]
    non_standard = [
        b"{'Id':1}",
        b"{Id:1}",
        b'{"Id":01}',
        b'{"Id":1,}',
        b'{"x":NaN}',
        b'{"x":"\t"}',
        b'{"x":"\\q"}',
        b"{/**/}",
    ]
    invalid_utf8 = [
        b'{"Id":1,"x":"\xff"}',
        b'{"Id":1,"x":"\xed\xa0\x80"}',
        VALID_PAYLOAD.encode("utf-16"),
    ]
    assert_parsing_matches_reference(
        spark,
        [
            *(valid + suffix for suffix in suffixes),
            *non_objects,
            *non_standard,
            *invalid_utf8,
        ],
    )


def test_truncated_payloads_and_missing_bytes_match_reference(spark):
    valid = VALID_PAYLOAD.encode()
    corrupted = [
        (valid[:i], valid[i:], valid[:i] + valid[i + 1 :]) for i in range(len(valid))
    ]
    assert_parsing_matches_reference(
        spark, [payload for variants in corrupted for payload in variants]
    )


def test_type_mismatches_and_duplicate_keys_do_not_affect_other_fields(spark):
    rng = Random(1)
    assert_parsing_matches_reference(
        spark, [generate_random_json(rng, 4, "o").encode() for _ in range(3000)]
    )


def test_event_time_is_truncated_to_seconds_and_null_outside_1970_to_2099(spark):
    expected = [
        (None, None),
        (-(2**63), None),
        (-1, None),
        (0, 0),
        (1_729_990_799_999, 1_729_990_799),
        (4_102_444_799_999, 4_102_444_799),
        (4_102_444_800_000, None),
        (2**63 - 1, None),
    ]
    times_df = make_df(spark, expected, "millis long").withColumn(
        "time", event_time(F.col("millis"))
    )
    assert collect_rows(times_df) == expected


def test_first_matching_rejection_reason_takes_precedence(spark):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b" ": "not_json_object",
        b'[{"CreatedAt":1}]': "not_json_object",
        b"{}": "no_time",
        b'{"createdAt":1}': "no_time",
        b'{"CreatedAt":1.0}': "no_time",
        b'{"CreatedAt":9223372036854775808}': "no_time",
        b'{"CreatedAt":1,"CreatedAt":"1"}': "no_time",
        b'{"CreatedAt":-1}': "time_out_of_range",
        b'{"CreatedAt":0,"User":5}': None,
    }
    parsed_df = with_parsed_record(
        records(spark, expected_reasons), prune_schema(load_schema(), ["CreatedAt"])
    )
    assert (
        dict(collect_rows(parsed_df.select("payload", rejection_reason())))
        == expected_reasons
    )


@pytest.fixture(params=["sample", "odd"])
def feed(request, spark, samples, odd_dir):
    data_dir = odd_dir if request.param == "odd" else str(samples / "sf0.001")
    return read_table(spark, data_dir, "posts").drop("received_at")


def test_dump_round_trip_preserves_all_27_fields(feed, folder):
    dump_feed(feed, folder / "dump")
    assert len(feed.columns) == 27
    assert_same_table(load_feed(folder / "dump").toArrow(), feed.toArrow())


def test_topic_round_trip_preserves_all_27_fields(spark, feed, folder):
    encode_feed(feed, load_schema().names).select("payload").write.text(
        str(folder / "topic")
    )
    decoded_df = decode_feed(
        FolderTopic(str(folder / "topic")).read(spark), load_schema()
    )
    assert_same_table(decoded_df.select(*feed.columns).toArrow(), feed.toArrow())


@pytest.mark.parametrize(
    "content",
    [None, "", "Id BIGNIT", "BIGINT", "{not json", '{"type":"struct"}', "Id BIGINT"],
)
def test_missing_or_invalid_schema_fails_before_reading_records(
    spark, tmp_path, content
):
    schema_file = tmp_path / "layout"
    if content is not None:
        schema_file.write_text(content)
    with pytest.raises(SchemaError):
        parse_with_layout_file(
            spark, str(tmp_path / "no such folder"), str(schema_file)
        )


def test_relative_schema_path_is_independent_of_working_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    assert len(load_schema("layouts/post.ddl")["User"].dataType) == 48


def infer_expected_fields(value: object, path: str) -> set[tuple[str, str]]:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "number",
    }
    fields = {(path, type_names.get(type(value), "null"))}
    if isinstance(value, dict):
        fields.update(
            *(
                infer_expected_fields(member, f"{path}.{key}")
                for key, member in value.items()
            )
        )
    elif isinstance(value, list):
        fields.update(
            *(infer_expected_fields(element, f"{path}[]") for element in value)
        )
    return fields


def test_schema_profiling_counts_each_path_and_type_once_per_record(spark, folder):
    rng = Random(2)
    payloads = [generate_random_json(rng, 3).encode() for _ in range(400)] + [
        None,
        b"\xff",
        b'{"x":NaN}',
        b'{"":{"":1}}',
    ]
    counts, first_seen = Counter(), {}
    for arrival_time, payload in enumerate(payloads):
        for field in set().union(
            *(
                infer_expected_fields(value, key)
                for key, value in (parse_json_object(payload) or {}).items()
            )
        ):
            counts[field] += 1
            first_seen.setdefault(field, arrival_time)
    profile_df = profile_payload_schema(
        records(spark, payloads), folder / "layout.json"
    )
    assert collect_rows(profile_df) == sorted(
        (*field, count, first_seen[field]) for field, count in counts.items()
    )


def test_schema_profiling_writes_loadable_schema(spark, folder):
    payloads = [
        b'{"Id":1,"At":1,"Tags":[{"Text":"a"}]}',
        b'{"Id":2,"At":1.5,"Void":null}',
        b'{"Id":"x","id":3}',
    ]
    profile_payload_schema(records(spark, payloads), folder / "layout.json")
    expected = "At double, Id long, Tags array<struct<Text: string>>, Void string"
    assert load_schema(f"file:{folder}/layout.json") == StructType.fromDDL(expected)
    with pytest.raises(SchemaError, match="no file"):
        load_schema(f"file:{folder}/other.json")
