"""Update the country tags of stored posts after a gazetteer change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.jobs.checks import require
from feedtide.operators.countries import CountryTagger
from feedtide.operators.locations import merge_changes
from feedtide.operators.phrases import text_key
from feedtide.operators.skew import repartition_for_write, lookup_join
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import MaterializedFrame
from feedtide.storage.versioned import VersionedTable

_POSTS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 16
_MAX_BUCKETS = 65_536


class TaggedPosts:
    """Country-tagged posts, hash-partitioned by location so that a gazetteer change rewrites few rows."""

    def __init__(self, path: SharedPath):
        self._table = VersionedTable(path, ["bucket"])

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def fill(self, posts: DataFrame, tagger: CountryTagger) -> None:
        """Tag the posts, which must have a ``location`` column, and overwrite the table with them."""
        num_buckets = min(
            max(posts.count() // _POSTS_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS
        )
        bucketed_posts = tagger.tag(posts).withColumn(
            "bucket", F.pmod(F.xxhash64("location"), num_buckets)
        )
        self._table.overwrite(repartition_for_write(bucketed_posts, ["bucket"]))

    def apply_changes(
        self, gazetteer: DataFrame, changes: DataFrame, merged_path: SharedPath
    ) -> DataFrame:
        """Write the merged gazetteer to a new directory, retag posts, and return the locations whose country changed.

        Only distinct locations are retagged, and only buckets containing a changed tag are rewritten.
        """
        merge_changes(gazetteer, changes).write.parquet(str(merged_path))
        tagger = CountryTagger(
            merged_path.spark.read.schema(gazetteer.schema).parquet(str(merged_path))
        )
        stored = self._table.read()
        old_tags = F.col("country").alias("old_country"), F.col("basis").alias(
            "old_basis"
        )
        locations = stored.groupBy("bucket", "location", *old_tags).agg(
            F.count("*").alias("num")
        )
        tag_changes = MaterializedFrame(
            tagger.tag(locations)
            .filter(
                (F.col("country") != F.col("old_country"))
                | (F.col("basis") != F.col("old_basis"))
            )
            .withColumnsRenamed({"country": "new_country", "basis": "new_basis"}),
            buckets=F.collect_set("bucket"),
        )
        if affected_buckets := list(tag_changes.figures["buckets"]):
            affected_posts = stored.filter(F.col("bucket").isin(affected_buckets))
            new_tags = tag_changes.rows.select(
                text_key("location").alias("_key"), "new_country", "new_basis"
            )
            retagged_posts = (
                lookup_join(
                    affected_posts.withColumn("_key", text_key("location")),
                    new_tags,
                    ["_key"],
                    "left",
                )
                .withColumns(
                    {tag: F.coalesce(f"new_{tag}", tag) for tag in ("country", "basis")}
                )
                .select(*stored.columns)
            )
            require(
                retagged_posts.count() == affected_posts.count(),
                "retagging would change the number of stored posts",
            )
            self._table.replace_partitions(
                repartition_for_write(retagged_posts, ["bucket"]), affected_buckets
            )
        country_changes = tag_changes.rows.filter(
            F.col("new_country") != F.col("old_country")
        )
        return country_changes.select("location", "old_country", "new_country", "num")
