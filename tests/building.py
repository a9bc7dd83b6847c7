"""Builders for small test inputs. All posts, accounts and locations are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide.sources.tables import table_schema, with_post_columns
from feedtide.sources.topics import FolderTopic
from tests.comparing import TABLES

# 2024-01-01 00:00 UTC in epoch seconds.
MIDNIGHT = 1_704_067_200

GAZETTEER = [
    ("Ukraine", "country", "Ukraine", 0),
    ("Україна", "country", "Ukraine", 0),
    ("Poland", "country", "Poland", 0),
    ("Germany", "country", "Germany", 0),
    ("Mexico", "country", "Mexico", 0),
    ("Guinea", "country", "Guinea", 0),
    ("Guinea-Bissau", "country", "Guinea-Bissau", 0),
    ("Georgia", "country", "Georgia", None),
    ("Georgia", "region", "United States", 9),
    ("New Mexico", "region", "United States", 0),
    ("Mexico City", "city", "Mexico", 0),
    ("Kyiv", "city", "Ukraine", 0),
    (" KYIV ", "city", "Ukraine", 1),
    ("Lviv", "city", "Ukraine", 0),
    ("Lviv", "city", "Ukraine", 0),
    ("Berlin", "city", "Germany", 0),
    ("Berlin", "city", "El Salvador", None),
    ("Paris", "city", "France", 2),
    ("Paris", "city", "United States", 1),
    ("Brest", "city", "France", -(2**63)),
    ("Brest", "city", "Belarus", -(2**63)),
    ("***", "city", "Poland", 0),
]


def at(minute: int, second: int = 0) -> int:
    """Return the time at the given offset from ``MIDNIGHT``, in epoch seconds."""
    return MIDNIGHT + minute * 60 + second


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=epoch_seconds)


def make_post(
    post_id: int | None,
    event_time: float,
    location: str | None = None,
    hashtags: Sequence[str | None] | None = (),
    author_id: int | None = 1,
    mentions: Sequence[int | None] = (),
    **columns: object,
) -> dict:
    """Build a ``posts`` row that contains the tracked keyword and is received at its event time."""
    return {
        "post_id": post_id,
        "created_at": round(event_time * 1000),
        "received_at": to_utc_datetime(event_time),
        "text": "News from Ukraine",
        "author": {"Id": author_id, "Location": location},
        "hashtag_entities": (
            None if hashtags is None else [{"Text": hashtag} for hashtag in hashtags]
        ),
        "user_mention_entities": [{"Id": account_id} for account_id in mentions],
        **columns,
    }


# The latest closed window covers the first ten minutes and contains the first five posts.
SEVEN_POSTS = [
    make_post(1, at(0, 10) + 0.9, "Kyiv, Ukraine", ["Ukraine", "Peace"]),
    make_post(2, at(0, 59) + 0.999, "Lviv", ["Ukraine", "Ukraine"]),
    make_post(3, at(1), "Berlin, Poland", ["ukraine"]),
    make_post(4, at(5, 30), None, []),
    make_post(5, at(9, 59), "the moon", None),
    make_post(6, at(10), "Germany / Ukraine", ["Peace"]),
    make_post(7, at(20), "Kyiv", ["Later"]),
]


def payload(row: dict) -> bytes:
    """Serialize the post fields used by the counts as a JSON topic message."""
    keys = {
        "Id": "post_id",
        "CreatedAt": "created_at",
        "Text": "text",
        "User": "author",
        "Retweet": "retweet",
    }
    fields = {key: row.get(column) for key, column in keys.items()} | {
        "HashtagEntities": row["hashtag_entities"]
    }
    return json.dumps(fields, ensure_ascii=False).encode()


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_posts_df(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    return with_post_columns(make_df(spark, posts, table_schema("posts")))


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write every table to a data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(tables.get(name, []), table_schema(name)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_topic_file(topic_dir: Path, posts: Iterable[dict | bytes]) -> FolderTopic:
    """Atomically add a JSON Lines file to a topic directory."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    temp_file = topic_dir / "_pending"
    temp_file.write_bytes(
        b"".join(
            (row if isinstance(row, bytes) else payload(row)) + b"\n" for row in posts
        )
    )
    temp_file.rename(topic_dir / f"{len(list(topic_dir.iterdir()))}.json")
    return FolderTopic(str(topic_dir))


def _to_arrow_table(rows: Iterable[tuple | dict], schema: StructType | str) -> pa.Table:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))
