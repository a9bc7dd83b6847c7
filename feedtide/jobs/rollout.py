"""Count posts by country using a gazetteer that can be updated while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import period_index
from feedtide.operators.countries import CountryTagger
from feedtide.operators.locations import merge_changes
from feedtide.operators.windows import SLIDING, Windows, window_bounds
from feedtide.storage.files import SharedPath
from feedtide.storage.versioned import VersionedTable
from feedtide.streaming.group import StreamGroup


class LiveGazetteer:
    """A versioned gazetteer that tags each micro-batch using the latest version published by any process."""

    def __init__(self, path: SharedPath):
        self._table = VersionedTable(path)
        self._edition = 0
        self._tagger: CountryTagger | None = None

    def start(self, gazetteer: DataFrame) -> None:
        """Write the initial version if the table does not exist."""
        if not self._table.exists():
            self._table.overwrite(gazetteer)

    def publish(self, changes: DataFrame) -> None:
        """Merge changes into the latest version and publish the result as a new version."""
        self._table.overwrite(merge_changes(self._table.read(), changes))

    def tag(self, batch_df: DataFrame) -> DataFrame:
        """Add ``country``, ``basis`` and ``edition`` (the gazetteer version used, starting at 1)."""
        version = self._table.version()
        if self._tagger is None or version != self._edition:
            self._edition, self._tagger = version, CountryTagger(self._table.read())
        return self._tagger.tag(batch_df).withColumn("edition", F.lit(version))


def count_posts_by_live_country(
    group: StreamGroup,
    posts: DataFrame,
    gazetteer: LiveGazetteer,
    windows: Windows = SLIDING,
) -> DataFrame:
    """Count posts per window and ``country``; ``merged_num`` counts those tagged by an updated gazetteer.

    A post keeps the country assigned when it was read. Only the group's relay depends on the gazetteer, so
    a new version of any size leaves the source offsets and open window state intact.
    """

    def tag_and_pre_aggregate(batch_df: DataFrame) -> DataFrame:
        return (
            gazetteer.tag(batch_df)
            .groupBy(
                period_index("event_time", windows.slide).alias("slide"), "country"
            )
            .agg(
                F.max("event_time").alias("event_time"),
                F.count("*").alias("num"),
                F.count_if(F.col("edition") > 1).alias("merged_num"),
            )
        )

    return (
        windows.watermarked(
            group.relay("live_tagging", posts, tag_and_pre_aggregate, cache=True)
        )
        .groupBy(windows.holding(), "country")
        .agg(F.sum("num").alias("num"), F.sum("merged_num").alias("merged_num"))
        .select(*window_bounds(), "country", "num", "merged_num")
    )
