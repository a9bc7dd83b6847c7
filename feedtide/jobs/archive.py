"""Archive parsed, country-tagged posts for backfills beyond the broker's retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedtide.functions.time import utc_date, utc_hour
from feedtide.operators.countries import CountryTagger
from feedtide.operators.parsing import decode_posts
from feedtide.operators.skew import repartition_for_write
from feedtide.sources.layout import POST_SCHEMA_PATH, load_schema
from feedtide.sources.topics import Topic
from feedtide.storage.files import SharedPath
from feedtide.streaming.group import StreamGroup
from feedtide.streaming.monitoring import observe_times
from feedtide.streaming.sinks import parquet_sink
from feedtide.streaming.stateful import tag_stream

_PARTITION_COLUMNS = ("event_date", "event_hour")
_SCHEMA = """
    partition_no bigint, record_offset bigint, received_at timestamp, post_id bigint, created_at bigint,
    event_time timestamp, text string, location string, hashtags array<string>, country string,
    event_date date, event_hour int
"""


def build_archive_job(
    topic: Topic,
    tagger: CountryTagger,
    archive_dir: SharedPath,
    state_dir: SharedPath,
    schema_path: str = POST_SCHEMA_PATH,
) -> StreamGroup:
    """Build a job that archives each record with an event time exactly once, however late, by UTC date and hour."""
    group = StreamGroup(state_dir)
    records = topic.stream(state_dir.spark)
    posts = decode_posts(
        records, load_schema(schema_path), ["post_id", "text", "location", "hashtags"]
    )
    archive_df = (
        tag_stream(group, observe_times(posts).dropna(subset=["event_time"]), tagger)
        .drop("basis")
        .withColumns(
            {"event_date": utc_date("event_time"), "event_hour": utc_hour("event_time")}
        )
    )
    group.add(
        "archive",
        parquet_sink(
            repartition_for_write(archive_df, _PARTITION_COLUMNS),
            archive_dir,
            _PARTITION_COLUMNS,
        ),
    )
    return group


def read_archive(archive_dir: SharedPath) -> DataFrame:
    """Read the archived posts with the columns that the batch operators expect."""
    return archive_dir.spark.read.schema(_SCHEMA).parquet(str(archive_dir))
