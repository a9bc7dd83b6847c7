"""Completeness checks and schema profiling for a topic's raw records."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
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

from feedtide.functions.batches import count_fields

MAX_LAYOUT_FIELDS = 1_000_000

# Spark cannot plan arbitrarily nested types. Deeper fields are typed as strings, which preserves their JSON.
_MAX_LAYOUT_DEPTH = 50
_SCALAR_TYPES = {
    "integer": LongType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
}


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report each partition's offset range and its counts of missing offsets, gaps and duplicate-key records.

    To avoid a sort, offsets are aggregated into 64-bit bitmaps. A run of consecutive offsets starts
    at each set bit whose next lower bit is clear. Each bitmap covers 63 offsets and reserves its
    lowest bit for the preceding offset.
    """
    offset = F.col("record_offset")
    slot = F.pmod(offset, F.lit(63)).cast("int")
    bit = F.struct((offset - slot).alias("map_start"), (slot + 1).alias("bit"))
    carry_bit = F.struct(
        F.try_add(offset, F.lit(1)).alias("map_start"), F.lit(0).alias("bit")
    )
    bitmap = F.col("present")
    run_starts = F.shiftrightunsigned(
        bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1))), 1
    )
    gaps = (
        records.select(
            "partition_no",
            F.inline(
                F.when(slot == 62, F.array(bit, carry_bit)).otherwise(F.array(bit))
            ),
        )
        .groupBy("partition_no", "map_start")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("present"))
        .groupBy("partition_no")
        .agg((F.sum(F.bit_count(run_starts)) - 1).alias("gaps"))
    )
    duplicate_count = F.when(
        F.col("record_key").isNotNull(), F.col("records") - 1
    ).otherwise(0)
    partition_stats = (
        records.groupBy("partition_no", "record_key")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count("*").alias("records"),
        )
        .groupBy("partition_no")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("records").alias("records"),
            F.sum(duplicate_count).alias("redelivered"),
        )
    )
    missing_count = (
        F.col("last_offset") - F.col("first_offset") + (1 - F.col("records"))
    ).alias("missing_offsets")
    return partition_stats.join(gaps, "partition_no").select(
        "partition_no",
        "first_offset",
        "last_offset",
        "records",
        missing_count,
        "gaps",
        "redelivered",
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the record count, first arrival time and ``parent`` for each field ``path`` and ``json_type``.

    Paths are dot-separated, with ``[]`` for each array level. Payloads that are not a single JSON
    object are skipped. Spark cannot traverse JSON of unknown depth, so Python workers parse it and
    aggregate each batch to its distinct paths before the shuffle. A payload nested too deeply for Python
    to decode (thousands of levels) fails the job rather than being silently skipped.
    """
    return (
        records.filter(F.col("payload").isNotNull())
        .select("payload", F.unix_micros("received_at").alias("received_micros"))
        .mapInArrow(
            count_fields,
            "path string, json_type string, parent string, records long, received_micros long",
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.timestamp_micros(F.min("received_micros")).alias("first_received_at"),
            F.max("parent").alias("parent"),
        )
    )


def infer_schema_from_profile(
    profile: DataFrame, max_fields: int = MAX_LAYOUT_FIELDS
) -> StructType:
    """Infer a schema from a field profile, using each field's most frequent type.

    When keys differ only in case, the most frequent is kept because a table cannot hold both. Dynamic keys can produce
    an unbounded number of fields and the schema must fit in memory, so exceeding ``max_fields`` raises ValueError.
    """
    fields = profile.take(max_fields + 1)
    if len(fields) > max_fields:
        raise ValueError(
            f"the payloads have more than {max_fields} fields; raise max_fields to lay them all out"
        )
    types_by_path = defaultdict(list)
    children = defaultdict(dict)
    for field in sorted(
        fields,
        key=lambda field: (
            -field.records,
            len(field.path),
            field.path,
            field.json_type,
        ),
    ):
        if field.json_type != "null":
            types_by_path[field.path].append(field.json_type)
        key = (
            field.path.removeprefix(f"{field.parent}.") if field.parent else field.path
        )
        if key and field.path != f"{field.parent}[]":
            children[field.parent].setdefault(key.lower(), (key, field.path))

    def build_struct(path: str, depth: int) -> StructType:
        struct = StructType()
        for key, child_path in sorted(children[path].values()):
            struct.add(key, infer_type(child_path, depth + 1))
        return struct

    def infer_type(path: str, depth: int) -> DataType:
        if depth > _MAX_LAYOUT_DEPTH:
            return StringType()
        most_common_type, *other_types = types_by_path[path] or ["string"]
        if most_common_type == "array":
            return ArrayType(infer_type(f"{path}[]", depth + 1))
        if most_common_type == "object" and children[path]:
            return build_struct(path, depth)
        if most_common_type == "integer" and "number" in other_types:
            return DoubleType()
        return _SCALAR_TYPES.get(most_common_type, StringType())

    return build_struct("", 0)
