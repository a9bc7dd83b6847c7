"""The main job: read raw posts from a topic and keep the dashboard's five result tables up to date.

One query parses, tags and pre-aggregates each micro-batch of the topic. Five downstream queries, each with
its own watermark and checkpoint, count the pre-aggregated rows, which are a tiny fraction of the input.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedtide.operators.countries import TRACKED_COUNTRY, CountryTagger
from feedtide.operators.parsing import decode_posts
from feedtide.operators.trends import PER_MINUTE, RESULT_TABLES, ResultTable
from feedtide.operators.windows import SLIDING, Windows
from feedtide.sources.layout import POST_SCHEMA_PATH, load_schema
from feedtide.sources.topics import Topic
from feedtide.storage.batch_log import BatchLog
from feedtide.storage.files import SharedPath
from feedtide.storage.results import ResultStore
from feedtide.streaming.group import StreamGroup
from feedtide.streaming.monitoring import observe_times
from feedtide.streaming.sinks import EmittedWindows, print_rows, windows_sink
from feedtide.streaming.stateful import pre_aggregated_counts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrendSettings:
    """Aggregation and state settings for the job. Only ``layout_path`` may change once state has been saved."""

    layout_path: str = POST_SCHEMA_PATH
    country: str = TRACKED_COUNTRY
    windows: Windows = SLIDING
    state_partitions: int | None = None
    stream_settings: Mapping[str, str] = field(default_factory=dict)


DEFAULT_SETTINGS = TrendSettings()


def get_closed_window_log(history: SharedPath, table: ResultTable) -> BatchLog:
    """Return the log of all closed windows for a sliding-window table, under the ``history`` directory."""
    key_ddl = f"{table.key} string, " if table.key else ""
    return BatchLog(
        history / table.name,
        f"window_start timestamp, window_end timestamp, {key_ddl}num bigint",
    )


class StoredOutput:
    """Writes all per-minute counts and each sliding-window table's latest closed window to a result store.

    A batch that closes no window leaves the table unchanged. If a ``history`` directory is given, every
    closed window is also appended there, exactly once.
    """

    def __init__(self, store: ResultStore, history: SharedPath | None = None):
        self._store = store
        self._history_folder = history
        self._histories: dict[ResultTable, BatchLog] = {}

    def sink(self, table: ResultTable, counts: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``table``, creating the table now so dashboards find it before a window closes."""
        self._store.create(table.name, table.stored_form(counts))
        if self._history_folder and table is not PER_MINUTE:
            self._histories[table] = get_closed_window_log(self._history_folder, table)
        return windows_sink(
            counts, partial(self._write, table), _get_output_mode(table)
        )

    def _write(self, table: ResultTable, batch: EmittedWindows) -> None:
        if table in self._histories:
            self._histories[table].append(batch.counts, batch.batch_id)
        if table is PER_MINUTE:
            output_df = batch.counts
            row_count = batch.num_rows
        else:
            output_df = batch.newest
            row_count = batch.newest_rows
        self._store.write(table.name, table.stored_form(output_df))
        log.info("%s: batch %d wrote %d rows", table.name, batch.batch_id, row_count)

    def histories(self) -> dict[ResultTable, DataFrame]:
        """Return all emitted windows for each sliding-window table."""
        return {table: history.read() for table, history in self._histories.items()}


@dataclass
class PrintedTotals:
    """Summary metrics for the rows that would have been written to a table."""

    num_rows: int = 0
    total: int = 0
    last_window_end: int | None = None


class PrintedOutput:
    """Prints each batch's row count and first rows instead of storing it, and tracks ``totals`` per table."""

    def __init__(self, max_rows: int = 20):
        self._max_rows = max_rows
        self.totals: dict[ResultTable, PrintedTotals] = {}

    def sink(self, table: ResultTable, counts: DataFrame) -> DataStreamWriter:
        """Return a stream writer that prints the counts for ``table``."""
        self.totals[table] = PrintedTotals()
        return windows_sink(
            counts, partial(self._print, table), _get_output_mode(table)
        )

    def _print(self, table: ResultTable, batch: EmittedWindows) -> None:
        title = f"{table.name}, batch {batch.batch_id}: {batch.num_rows} rows"
        print_rows(title, table.stored_form(batch.counts), self._max_rows)
        previous = PrintedTotals() if table is PER_MINUTE else self.totals[table]
        self.totals[table] = PrintedTotals(
            previous.num_rows + batch.num_rows,
            previous.total + batch.total,
            batch.newest_end,
        )


def _get_output_mode(table: ResultTable) -> str:
    return "complete" if table is PER_MINUTE else "append"


def build_trend_job(
    topic: Topic,
    tagger: CountryTagger,
    output: StoredOutput | PrintedOutput,
    state_dir: SharedPath,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> StreamGroup:
    """Build the job's queries, ready to ``catch_up`` or ``serve``. They resume from checkpoints in ``state_dir``."""
    schema = load_schema(settings.layout_path)
    posts = observe_times(
        decode_posts(topic.stream(state_dir.spark), schema, ["location", "hashtags"])
    )
    group = StreamGroup(state_dir, settings.state_partitions, settings.stream_settings)
    projected = posts.select("event_time", "location", "hashtags")
    for table, counts in pre_aggregated_counts(
        group, projected, tagger, settings.country, settings.windows
    ).items():
        group.add(table.name, output.sink(table, counts))
    return group


def read_stored_counts(store: ResultStore) -> dict[ResultTable, DataFrame]:
    """Read the five result tables and convert them from the storage schema back to the count schema."""
    return {table: table.count_form(store.read(table.name)) for table in RESULT_TABLES}
