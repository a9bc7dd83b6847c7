"""Validate a topic, quarantining records that all counts would silently drop, with a rejection reason."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.jobs.checks import require
from feedtide.operators.parsing import rejection_reason, with_parsed_record
from feedtide.sources.layout import POST_SCHEMA_PATH, load_schema, prune_schema
from feedtide.sources.topics import Topic
from feedtide.storage.files import SharedPath
from feedtide.streaming.group import StreamGroup
from feedtide.streaming.monitoring import observe_input, total
from feedtide.streaming.sinks import parquet_sink

log = logging.getLogger(__name__)


class Quarantine:
    """Splits a topic's records into accepted and rejected partitions in one pass, preserving their raw bytes."""

    def __init__(
        self,
        topic: Topic,
        path: SharedPath,
        state_dir: SharedPath,
        schema_path: str = POST_SCHEMA_PATH,
    ):
        schema = prune_schema(load_schema(schema_path), ["CreatedAt"])
        validated_records = (
            with_parsed_record(observe_input(topic.stream(state_dir.spark)), schema)
            .withColumn("reason", rejection_reason())
            .withColumn(
                "verdict",
                F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"),
            )
            .drop("record")
        )
        self._folder = path
        self._schema = validated_records.schema
        self._group = StreamGroup(state_dir)
        self._group.add(
            "quarantine", parquet_sink(validated_records, path, ["verdict"])
        )

    def catch_up(self) -> None:
        """Validate new records and check that the number of rows written matches the number read."""
        rows_before = self._stored().count() if self._folder.exists() else 0
        rows_read = total(self._group.catch_up(), "quarantine", "rows_read")
        rows_written = self._stored().count() - rows_before
        require(
            rows_written == rows_read,
            f"{rows_read} records were read, but {rows_written} were accepted or rejected",
        )
        log.info("sorted %d records", rows_read)

    def accepted(self) -> DataFrame:
        """Return the records with a valid event time, regardless of their other fields."""
        return (
            self._stored()
            .filter(F.col("verdict") == "accepted")
            .drop("verdict", "reason")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records, each with the first ``reason`` that applies."""
        return self._stored().filter(F.col("verdict") == "rejected").drop("verdict")

    def _stored(self) -> DataFrame:
        return self._folder.spark.read.schema(self._schema).parquet(str(self._folder))
