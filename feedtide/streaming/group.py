"""Manage a job's streaming queries, which share a state directory and stop together."""

from __future__ import annotations

import logging
import threading
import zlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedtide.session import SHUFFLE_PARTITIONS, scoped_settings
from feedtide.storage.batch_log import BatchLog
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import cached
from feedtide.streaming.monitoring import BatchReport, observe_relay

log = logging.getLogger(__name__)

TRIGGER_PERIOD = 60

_POLL_SECONDS = 0.5
# Number of times per trigger interval that output queries poll for the next relay batch.
_RELAY_CHECKS_PER_PERIOD = 60

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Mounted file systems already rename atomically; the default manager spawns a subprocess each time.
_MOUNTED_STATE = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass
class _ManagedQuery:
    name: str
    writer: DataStreamWriter
    query: StreamingQuery | None = None
    last_progress: str | None = None
    last_reported: int = -1
    relay_batch_read: int = -1

    def new_reports(self) -> Iterator[BatchReport]:
        latest_progress = self.query.lastProgress
        if latest_progress is None or latest_progress.timestamp == self.last_progress:
            return
        self.last_progress = latest_progress.timestamp
        for progress in self.query.recentProgress:
            # Idle queries also report progress, using the ID of a batch that has not run yet.
            if (
                progress.batchId > self.last_reported
                and "addBatch" in progress.durationMs
            ):
                report = BatchReport.of(self.name, progress)
                self.last_reported = report.batch_id
                if report.relay_batch is not None:
                    self.relay_batch_read = report.relay_batch
                yield report


class StreamGroup:
    """A group of named queries, each resuming from its own checkpoint under ``state_dir``.

    ``settings`` apply to these queries only, not to the caller's session. ``state_partitions`` is
    fixed by a query's first run and defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        state_dir: SharedPath,
        state_partitions: int | None = None,
        settings: Mapping[str, str] | None = None,
    ):
        self.spark = state_dir.spark
        self.state = state_dir
        self.settings = {
            # No-data micro-batches emit closed windows even when no new posts arrive.
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
            **(_MOUNTED_STATE if state_dir.scheme == "file" else {}),
            **(settings or {}),
        }
        self._state_partitions = state_partitions
        self._outputs: list[_ManagedQuery] = []
        self._relay: _ManagedQuery | None = None
        self._relayed: BatchLog | None = None

    def add(self, name: str, writer: DataStreamWriter) -> None:
        """Register an output query. ``name`` identifies its checkpoint and must be stable across runs."""
        self._outputs.append(_ManagedQuery(name, writer))

    def relay(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        cache: bool = False,
    ) -> DataFrame:
        """Apply a batch transformation once per micro-batch and return the results as a new stream.

        Spark does not share work between streaming queries, so the relay reads and parses the source
        once for all outputs. It also allows a stateless join or aggregation upstream of them. A group
        has at most one relay, and all its outputs consume it. Set ``cache`` if the transformation
        reads its input more than once.
        """
        if self._relay:
            raise ValueError(f"this group already has the relay {self._relay.name}")

        def transform_with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
            return transform(batch_df).withColumn(
                "relay_batch", F.lit(batch_id).cast("long")
            )

        empty_df = self.spark.read.schema(stream_df.schema).parquet()
        relay_log = self._relayed = BatchLog(
            self.state / f"{name}-rows", transform_with_batch_id(empty_df, 0).schema
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if cache else nullcontext():
                relay_log.append(transform_with_batch_id(batch_df, batch_id), batch_id)

        self._relay = _ManagedQuery(
            name, stream_df.writeStream.foreachBatch(write_batch)
        )
        return observe_relay(relay_log.stream()).drop("relay_batch")

    def catch_up(self) -> list[BatchReport]:
        """Process all currently available data, emit any windows it closes, and stop."""
        reports = []
        for stage in self._stages():
            with self._started(stage):
                for member in stage:
                    while not member.query.awaitTermination(_POLL_SECONDS):
                        reports += self._poll(stage)
                reports += self._poll(stage)
        return reports

    def serve(
        self, period: float = TRIGGER_PERIOD, stop_event: threading.Event | None = None
    ) -> None:
        """Read the sources every ``period`` seconds until ``stop_event`` is set or any query fails or stops."""
        stop_event = stop_event or threading.Event()
        members = [member for stage in self._stages() for member in stage]
        with self._started(members, period):
            while all(
                member.query.isActive for member in members
            ) and not stop_event.wait(_POLL_SECONDS):
                for report in self._poll(members):
                    if report.seconds > period:
                        log.warning(
                            "%s is falling behind: a batch took %.1f s",
                            report.query,
                            report.seconds,
                        )
            self._poll(members)

    def serve_first_period(self, period: float = TRIGGER_PERIOD) -> list[BatchReport]:
        """Run like ``serve``, but stop once every output has processed the first trigger's data."""
        upstream, *downstream_stages = self._stages()
        downstream = [member for stage in downstream_stages for member in stage]
        reports = []
        with self._started(upstream + downstream, period):
            for source in upstream:
                while (
                    source.query.lastProgress is None
                    and not source.query.awaitTermination(_POLL_SECONDS)
                ):
                    reports += self._poll(upstream + downstream)
            with ThreadPoolExecutor() as pool:
                list(
                    pool.map(
                        lambda output: output.query.processAllAvailable(), downstream
                    )
                )
            return reports + self._poll(upstream + downstream)

    def _stages(self) -> list[list[_ManagedQuery]]:
        return [[self._relay], self._outputs] if self._relay else [self._outputs]

    @contextmanager
    def _started(
        self, members: list[_ManagedQuery], period: float | None = None
    ) -> Iterator[None]:
        """Run the queries concurrently and stop them all when the context exits, even on error."""
        with ExitStack() as cleanup:
            for member in members:
                member.query = self._start(member, period)
                cleanup.callback(member.query.stop)
            yield

    def _start(self, member: _ManagedQuery, period: float | None) -> StreamingQuery:
        is_output = member is not self._relay
        if period is None:
            writer = member.writer.trigger(availableNow=True)
        else:
            trigger_seconds = (
                period / _RELAY_CHECKS_PER_PERIOD
                if is_output and self._relay
                else period
            )
            writer = member.writer.trigger(
                processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
            )
        # Query names must be unique across jobs that share a session.
        writer.queryName(f"{member.name}_{zlib.crc32(str(self.state).encode()):08x}")
        writer.option("checkpointLocation", str(self.state / member.name))
        settings = dict(self.settings)
        if is_output and self._state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(self._state_partitions)
        with scoped_settings(self.spark, settings):
            return writer.start()

    def _poll(self, members: list[_ManagedQuery]) -> list[BatchReport]:
        """Log and return reports for batches completed since the last call. Re-raises any query failure."""
        reports = []
        for member in members:
            if error := member.query.exception():
                raise error
            for report in member.new_reports():
                log.info("%s", report)
                reports.append(report)
        if self._relayed:
            # Keep each batch directory until the relay commits the batch, so a restart cannot append it twice.
            min_consumed_batch_id = min(
                output.relay_batch_read for output in self._outputs
            )
            self._relayed.discard_through(
                min(min_consumed_batch_id, self._relay.last_reported)
            )
        return reports
