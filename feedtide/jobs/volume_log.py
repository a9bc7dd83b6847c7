"""Updates the two post-volume outputs once per delivery and logs each run's input and output row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import timestamp_literal
from feedtide.operators.trends import PER_MINUTE, TOTALS, minute_counts, post_counts
from feedtide.storage.batch_log import BatchLog
from feedtide.storage.files import SharedPath
from feedtide.storage.versioned import VersionedTable
from feedtide.streaming.group import StreamGroup
from feedtide.streaming.monitoring import observe_times, total
from feedtide.streaming.sinks import complete_sink, parquet_sink

_INPUT = "input"
_SCHEMA = "delivery timestamp, rows_read bigint, rows_without_time bigint, minute_rows bigint, window_rows bigint"


class VolumeMetricsJob:
    """Writes the per-minute history and closed sliding-window totals. Metrics come from the running queries."""

    def __init__(self, posts: DataFrame, output_dir: SharedPath, group: StreamGroup):
        self._group = group
        self._log = BatchLog(output_dir / "log", _SCHEMA)
        minute_table = VersionedTable(output_dir / PER_MINUTE.name)
        group.add(PER_MINUTE.name, complete_sink(minute_counts(posts), minute_table))
        group.add(
            TOTALS.name, parquet_sink(post_counts(posts), output_dir / TOTALS.name)
        )
        # Count the input in a shuffle-free query so that stage retries cannot inflate the metrics.
        group.add(_INPUT, observe_times(posts).writeStream.format("noop"))

    def process(self, delivery_time: int) -> None:
        """Process the newly arrived delivery and log the run's metrics under ``delivery_time``."""
        reports = self._group.catch_up()
        metrics = {
            "rows_read": total(reports, _INPUT, "rows_read"),
            "rows_without_time": total(reports, _INPUT, "rows_without_time"),
            "minute_rows": total(reports, PER_MINUTE.name, "rows_emitted"),
            "window_rows": total(reports, TOTALS.name, "rows_emitted"),
        }
        entry = self._group.spark.range(1, numPartitions=1).select(
            timestamp_literal(delivery_time).alias("delivery"),
            *(F.lit(value).cast("long").alias(name) for name, value in metrics.items()),
        )
        self._log.append(entry, delivery_time)

    def read_log(self) -> DataFrame:
        return self._log.read()
