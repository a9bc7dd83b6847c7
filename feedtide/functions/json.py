"""Strict JSON parsing that preserves the valid fields of a partially invalid record.

``from_json`` alone accepts trailing text after the object, can misparse an array whose elements have
the wrong type, and keeps an earlier value when a duplicate key has the wrong type. Valid payloads
are parsed once here. Only those flagged as corrupt records go through the slower fallback parser.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from feedtide.functions.evaluation import let

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_stumbled",
}


def parse_object(payload: Column, schema: StructType) -> Column:
    """Parse UTF-8 bytes into a struct with the given schema; null unless they are exactly one JSON object.

    Missing or wrongly typed fields are null, non-string JSON in a string field is kept as text,
    and the last value wins for duplicate keys.
    """
    # Wrap the payload between two sentinels holding its hash, which the payload itself cannot contain.
    # It is a single JSON value if and only if the array has three elements with a sentinel at each end.
    digest = F.xxhash64(payload)
    sentinel = F.concat(F.lit('{"_seal":'), digest.cast("string"), F.lit("}"))
    text = F.try_validate_utf8(payload.cast("string"))
    wrapped_json = F.concat(
        F.lit('{"body":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit('],"complete":true}'),
    )

    def unwrap(wrapper: Column) -> Column:
        first, body, last = (F.get(wrapper["body"], index) for index in range(3))
        is_valid = (
            (F.size(wrapper["body"]) == 3)
            & (first["_seal"] == digest)
            & (last["_seal"] == digest)
        )
        return F.when(is_valid, body.dropFields("_seal"))

    def unwrap_or_reparse(parsed: Column) -> Column:
        corrupt_record = parsed["_stumbled"]
        is_well_formed = F.from_json(corrupt_record, "complete boolean", STRICT_JSON)[
            "complete"
        ]
        fallback = _parse_tolerantly(
            corrupt_record,
            schema,
            lambda json_text, relaxed_schema: let(
                _parse_wrapped_json(json_text, relaxed_schema), unwrap
            ),
        )
        return F.when(corrupt_record.isNull(), unwrap(parsed)).when(
            is_well_formed, fallback
        )

    return let(_parse_wrapped_json(wrapped_json, schema), unwrap_or_reparse)


def _parse_wrapped_json(wrapped_json: Column, schema: StructType) -> Column:
    element_schema = StructType([*schema, StructField("_seal", LongType())])
    wrapper_schema = (
        StructType()
        .add("body", ArrayType(element_schema))
        .add("complete", BooleanType())
    )
    return F.from_json(
        wrapped_json, wrapper_schema.add("_stumbled", StringType()), STRICT_JSON
    )


def _parse_tolerantly(
    text: Column, data_type: DataType, parse: Callable[[Column, DataType], Column]
) -> Column:
    """Parse twice with array elements as strings: once unmodified and once with duplicate keys reset.

    Setting each key to null just before its value makes a wrongly typed duplicate clear the earlier value.
    """
    relaxed_type = _with_string_array_elements(data_type)
    keys = "|".join(re.escape(name) for name in sorted(set(_field_names(relaxed_type))))
    reset_text = F.regexp_replace(
        text, rf'([{{,]\s*)("(?:{keys})")\s*:', "$1$2:null,$2:"
    )
    return let(
        F.array(parse(text, relaxed_type), parse(reset_text, relaxed_type)),
        lambda results: _merge_parse_results(results[0], results[1], data_type),
    )


def _parse_element(raw: Column, data_type: DataType) -> Column:
    wrapped_json = F.concat(F.lit('{"element":'), raw, F.lit("}"))
    return F.from_json(
        wrapped_json, StructType().add("element", data_type), STRICT_JSON
    )["element"]


def _merge_parse_results(
    original: Column, with_resets: Column, data_type: DataType
) -> Column:
    """Take strings from the unmodified parse, and parse array elements individually to isolate invalid ones."""
    if isinstance(data_type, StringType):
        return original
    if isinstance(data_type, StructType):
        value = F.struct(
            *(
                _merge_parse_results(
                    original[f.name], with_resets[f.name], f.dataType
                ).alias(f.name)
                for f in data_type
            )
        )
    elif data_type == ArrayType(StringType()):
        value = original
    elif isinstance(data_type, ArrayType):
        value = F.transform(
            original,
            lambda raw: _parse_tolerantly(raw, data_type.elementType, _parse_element),
        )
    else:
        return with_resets
    return F.when(with_resets.isNotNull(), value)


def _field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield field.name
            yield from _field_names(field.dataType)


def _with_string_array_elements(data_type: DataType) -> DataType:
    """Return the type with all array elements changed to strings, which accept any JSON value."""
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_array_elements(field.dataType))
                for field in data_type
            ]
        )
    return data_type
