"""Replay recorded rows in arrival order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.time import HOUR, period_index
from feedtide.storage.scratch import create_scratch_folder


class ReplayBatches:
    """Recorded rows partitioned into one batch per non-empty ``received_at`` period.

    The rows are partitioned in a single pass. A batch's ID is the start of its period in epoch
    seconds. A batch is not visible to ``stream`` until ``arrive`` publishes it.
    """

    def __init__(self, df: DataFrame, period: int = HOUR):
        self._spark = df.sparkSession
        self._schema = df.schema
        scratch_dir = create_scratch_folder(self._spark, "deliveries")
        self._waiting = scratch_dir / "waiting"
        self._arrived = scratch_dir / "arrived"
        self._arrived.make_folder()
        batched_df = df.withColumn(
            "delivery", period_index("received_at", period) * period
        )
        batched_df.write.partitionBy("delivery").parquet(str(self._waiting))
        self.names = sorted(
            int(value) for value in self._waiting.partition_values("delivery")
        )

    def arrive(self) -> Iterator[int]:
        """Publish the batches one at a time, oldest first, yielding each batch ID."""
        for batch_id in self.names:
            (self._waiting / f"delivery={batch_id}").move_to(
                self._arrived / str(batch_id)
            )
            yield batch_id

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the published batches as a stream."""
        reader = spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self._arrived))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all published batches, or only the given batch."""
        path = self._arrived if batch_id is None else self._arrived / str(batch_id)
        return self._spark.read.schema(self._schema).parquet(
            str(path), recursiveFileLookup=True
        )
