"""Schema files that define the fields and types a job expects in a JSON payload."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from importlib import resources
from pathlib import Path
from urllib.parse import urlparse

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from feedtide.storage.files import SharedPath

POST_SCHEMA_PATH = "layouts/post.ddl"
POST_DETAILS_SCHEMA_PATH = "layouts/post_details.ddl"


class SchemaError(ValueError):
    """Raised when a schema file is missing, cannot be parsed, or lacks a required field."""


def load_schema(path: str = POST_SCHEMA_PATH) -> StructType:
    """Load a schema from a file containing a DDL column list or Spark schema JSON.

    Relative paths are resolved against the package directory, regardless of the working
    directory. URIs refer to files on the cluster's file system.
    """
    try:
        text = _read_text(path).strip()
        schema = (
            StructType.fromJson(json.loads(text))
            if text.startswith("{")
            else DataType.fromDDL(text)
        )
    except (OSError, ValueError, KeyError, TypeError, PySparkException) as error:
        raise SchemaError(f"cannot load the layout {path}: {error}") from error
    if not isinstance(schema, StructType) or not schema.fields:
        raise SchemaError(f"the layout {path} declares no fields")
    return _make_nullable(schema)


def _read_text(path: str) -> str:
    if urlparse(path).scheme:
        return SharedPath(SparkSession.active(), path).read_text()
    file = (
        Path(path) if Path(path).is_absolute() else resources.files("feedtide") / path
    )
    return file.read_text(encoding="utf-8")


def prune_schema(schema: DataType, paths: Iterable[str]) -> DataType:
    """Prune a schema to the given dotted field paths so the parser can skip unused fields."""
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    subpaths_by_field = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        if not isinstance(schema, StructType) or name not in schema.names:
            raise SchemaError(f"the layout has no field {path}")
        subpaths_by_field[name].append(subpath)
    pruned_schema = StructType()
    for name, subpaths in subpaths_by_field.items():
        field_type = schema[name].dataType
        pruned_schema.add(
            name, field_type if "" in subpaths else prune_schema(field_type, subpaths)
        )
    return pruned_schema


def _make_nullable(data_type: DataType) -> DataType:
    """Recursively make fields nullable, since payloads may violate the declared nullability."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_make_nullable(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _make_nullable(field.dataType))
                for field in data_type
            ]
        )
    return data_type
