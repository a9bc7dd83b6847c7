"""A table of authors with their latest profile and country, upserted from the stream of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedtide.operators.authors import get_latest_profiles
from feedtide.operators.countries import CountryTagger
from feedtide.storage.files import SharedPath
from feedtide.storage.versioned import VersionedTable

_SCHEMA = """
    author_id bigint, created_at bigint, received_at timestamp, followers bigint, screen_name string,
    location string, country string, first_time timestamp, last_time timestamp, num bigint
"""


class AuthorTable:
    """One row per author. A late, older post adds to the counts but never overwrites a newer profile.

    The table is merge-on-read: each batch is appended, and reads select the latest profile. It is
    compacted once every ``max_parts`` batches to keep reads cheap.
    """

    def __init__(self, path: SharedPath, tagger: CountryTagger, max_parts: int = 360):
        self._tagger = tagger
        self._max_parts = max_parts
        self._table = VersionedTable(path)
        self._table.create(_SCHEMA)

    def sink(self, profiles: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts a stream produced by ``extract_profiles``."""
        return profiles.writeStream.foreachBatch(self.upsert)

    def upsert(self, profiles: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Replaying a batch after a restart is a no-op."""
        changes = self._tagger.tag(get_latest_profiles(profiles)).drop("basis")
        self._table.merge(
            changes,
            lambda stored, updates: get_latest_profiles(stored.union(updates)),
            batch_id,
            self._max_parts,
        )

    def read(self) -> DataFrame:
        return get_latest_profiles(self._table.read()).select(
            "author_id",
            "screen_name",
            "location",
            "followers",
            "country",
            "first_time",
            "last_time",
            "num",
        )
