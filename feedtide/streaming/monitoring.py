"""Metrics collected from running streaming queries without an extra pass over the data.

Rows observed before a shuffle are counted again if Spark recomputes them after losing an executor.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress


def observe_input(df: DataFrame) -> DataFrame:
    """Report this DataFrame's row count as the query's input, overriding Spark's source row count."""
    return df.observe("input", F.count("*").alias("rows_read"))


def observe_times(posts: DataFrame) -> DataFrame:
    """Record the maximum event time and the number of posts with a null one, which all counts exclude."""
    return posts.observe(
        "times",
        F.count_if(F.col("event_time").isNull()).alias("rows_without_time"),
        F.unix_seconds(F.max("event_time")).alias("latest_time"),
    )


def observe_output(df: DataFrame) -> DataFrame:
    """Count the rows that a query emits to its sink."""
    return df.observe("output", F.count("*").alias("rows_emitted"))


def observe_relay(df: DataFrame) -> DataFrame:
    """Record the latest ``relay_batch`` that a query has read."""
    return df.observe("relay", F.max("relay_batch").alias("relay_batch"))


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one micro-batch of a query. Metrics that the query does not observe are None."""

    query: str
    batch_id: int
    seconds: float
    rows_read: int
    rows_without_time: int | None = None
    # Spark counts one row per task's partial aggregate for an already closed window, not one per input row.
    late_rows_dropped: int | None = None
    rows_emitted: int | None = None
    state_rows: int | None = None
    latest_time: int | None = None
    relay_batch: int | None = None

    @classmethod
    def of(cls, query_name: str, progress: StreamingQueryProgress) -> BatchReport:
        metrics = {"rows_read": progress.numInputRows}
        if state_operators := progress.stateOperators:
            metrics["late_rows_dropped"] = sum(
                op.numRowsDroppedByWatermark for op in state_operators
            )
            metrics["state_rows"] = sum(op.numRowsTotal for op in state_operators)
        for observed in progress.observedMetrics.values():
            metrics |= {
                name: value
                for name, value in observed.asDict().items()
                if name in cls.__dataclass_fields__
            }
        return cls(
            query_name, progress.batchId, progress.batchDuration / 1000, **metrics
        )

    def __str__(self) -> str:
        metrics = {
            "rows read": self.rows_read,
            "without a usable time": self.rows_without_time,
            "partial counts dropped as late": self.late_rows_dropped,
            "rows emitted": self.rows_emitted,
            "in state": self.state_rows,
        }
        summary = ", ".join(
            f"{value} {label}" for label, value in metrics.items() if value is not None
        )
        return f"{self.query}, batch {self.batch_id}, {self.seconds:.1f} s: {summary}"


def total(reports: Iterable[BatchReport], query_name: str, metric: str) -> int:
    """Sum a metric across the batches of the given query."""
    return sum(
        getattr(report, metric) or 0 for report in reports if report.query == query_name
    )


def max_observed_event_time(reports: Iterable[BatchReport]) -> int | None:
    """Return the maximum event time observed in these batches, in epoch seconds."""
    return max(
        (report.latest_time for report in reports if report.latest_time is not None),
        default=None,
    )
