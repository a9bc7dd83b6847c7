"""Streaming job that tags each record in a topic with its author's country."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame

from feedtide.operators.countries import CountryTagger
from feedtide.operators.parsing import decode_posts
from feedtide.sources.layout import POST_SCHEMA_PATH, load_schema
from feedtide.sources.topics import Topic
from feedtide.storage.batch_log import BatchLog
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import cached
from feedtide.streaming.group import StreamGroup


def tagged_records(path: SharedPath) -> BatchLog:
    """Return the table of tagged records at ``path``."""
    return BatchLog(
        path,
        "partition_no bigint, record_offset bigint, location string, country string",
    )


def build_tagging_job(
    topic: Topic,
    tagger: CountryTagger,
    table: BatchLog,
    state_dir: SharedPath,
    schema_path: str = POST_SCHEMA_PATH,
) -> StreamGroup:
    """Build a job that appends each record once, in the batch it arrives in. The gazetteer may change between runs."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with nullcontext() if tagger.tags_streams else cached(batch_df):
            table.append(tagger.tag(batch_df).drop("basis"), batch_id)

    records = decode_posts(
        topic.stream(state_dir.spark), load_schema(schema_path), ["location"]
    )
    locations = records.select("partition_no", "record_offset", "location")
    group = StreamGroup(state_dir)
    group.add("tagged_records", locations.writeStream.foreachBatch(append_batch))
    return group
