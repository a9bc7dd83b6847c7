"""Infer a schema file by profiling a topic's payloads."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame

from feedtide.operators.topic_health import (
    MAX_LAYOUT_FIELDS,
    infer_schema_from_profile,
    profile_fields,
)
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import materialize

log = logging.getLogger(__name__)


def profile_payload_schema(
    records: DataFrame, schema_file: SharedPath, max_fields: int = MAX_LAYOUT_FIELDS
) -> DataFrame:
    """Write an inferred schema file for the parsing jobs, and return the profile of observed fields and types."""
    field_profile = materialize(profile_fields(records))
    schema_file.write_text(
        json.dumps(
            infer_schema_from_profile(field_profile, max_fields).jsonValue(), indent=2
        )
    )
    log.info("wrote the layout of the fields seen to %s", schema_file)
    return field_profile.drop("parent")
