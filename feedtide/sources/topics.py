"""Topics of JSON records, backed by Kafka, a JSON Lines directory or a Parquet capture.

Every topic is read from its earliest record, as a stream of ``partition_no``, ``record_offset``,
``received_at``, ``record_key`` and ``payload``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedtide.sources.tables import (
    repartition_single_file,
    stream_parquet,
    table_schema,
)

KAFKA_FORMAT = "kafka"


class Topic(Protocol):
    """A readable topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, starting from the earliest record."""


class WritableTopic(Topic, Protocol):
    """A topic that also supports publishing."""

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of ``record_key`` and ``payload``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    max_records_per_batch: int | None = None
    # Additional connector options, such as "kafka.security.protocol". May contain secrets.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, parallelism: int) -> dict[str, str]:
        """Return the Kafka source options. High-volume partitions are split across multiple tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(parallelism),
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return _from_kafka_rows(spark.readStream.load(format=KAFKA_FORMAT, **options))

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the records currently retained by the broker."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return _from_kafka_rows(spark.read.load(format=KAFKA_FORMAT, **options))

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        messages_df = records.select(
            F.col("record_key").alias("key"), F.col("payload").alias("value")
        )
        return messages_df.writeStream.format(KAFKA_FORMAT).options(
            **self.write_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A JSON Lines directory used in place of a broker. Does not store keys, partitions or offsets."""

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return _from_lines(reader.text(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the records published so far."""
        return _from_lines(spark.read.text(self.path))

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        return (
            records.select("payload")
            .writeStream.format("text")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class CapturedTopic:
    """A Parquet capture of a broker's records."""

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        records = stream_parquet(
            spark, self.path, table_schema("post_topic"), self.max_files_per_batch
        )
        return repartition_single_file(records, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the records captured so far."""
        return repartition_single_file(
            spark.read.schema(table_schema("post_topic")).parquet(self.path), self.path
        )


def _from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
    )


def _from_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        F.lit(None).cast("long").alias("partition_no"),
        F.lit(None).cast("long").alias("record_offset"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit(None).cast("binary").alias("record_key"),
        F.col("value").cast("binary").alias("payload"),
    )
