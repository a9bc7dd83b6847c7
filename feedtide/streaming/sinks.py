"""Streaming sinks. Each sink function returns a writer for a ``StreamGroup`` to start."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedtide.functions.time import timestamp_literal
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import cached
from feedtide.storage.versioned import VersionedTable
from feedtide.streaming.monitoring import observe_output

_console_lock = threading.Lock()


@dataclass(frozen=True)
class EmittedWindows:
    """The window counts emitted by one micro-batch. Never empty."""

    counts: DataFrame
    batch_id: int
    num_rows: int
    total: int
    newest_end: int
    newest_rows: int

    @property
    def newest(self) -> DataFrame:
        """The rows of the latest window."""
        return self.counts.filter(
            F.col("window_end") == timestamp_literal(self.newest_end)
        )


def parquet_sink(
    df: DataFrame, path: SharedPath, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append each row exactly once to a Parquet table."""
    writer = observe_output(df).writeStream.format("parquet")
    return writer.partitionBy(*partition_by).option("path", str(path))


def complete_sink(counts: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Overwrite a table with the full aggregate after every micro-batch. Late rows are never dropped."""
    writer = observe_output(counts).writeStream.outputMode("complete")
    return writer.foreachBatch(lambda batch_df, _: table.overwrite(batch_df))


def windows_sink(
    counts: DataFrame,
    handler: Callable[[EmittedWindows], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``handler`` for each micro-batch that emits window counts, caching them to avoid recomputation.

    The last batch is replayed after a failure, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            per_window = batch_df.groupBy("window_end").agg(
                F.count("*").alias("rows"), F.sum("num").alias("num")
            )
            summary = per_window.agg(
                F.sum("rows").alias("num_rows"),
                F.sum("num").alias("total"),
                F.unix_seconds(F.max("window_end")).alias("newest_end"),
                F.max_by("rows", "window_end").alias("newest_rows"),
            ).first()
            if summary["num_rows"]:
                handler(EmittedWindows(batch_df, batch_id, **summary.asDict()))

    return (
        observe_output(counts)
        .writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
    )


def print_rows(title: str, df: DataFrame, max_rows: int) -> None:
    """Print the first rows untruncated, holding a lock so that concurrent queries do not interleave output."""
    with _console_lock:
        print(title)
        df.show(max_rows, truncate=False)
