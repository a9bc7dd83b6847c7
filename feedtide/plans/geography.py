"""Queries for resolving author countries and maintaining the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs.retag import TaggedPosts
from feedtide.operators import locations
from feedtide.operators.authors import build_country_history
from feedtide.operators.countries import CountryTagger
from feedtide.plans.support import create_country_tagger, read_tagged_posts
from feedtide.sources.tables import read_posts, read_table
from feedtide.storage.scratch import create_scratch_folder


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post with the country named in the author's location, falling back to a city or region match."""
    return create_country_tagger(spark, data_dir).tag(
        read_posts(spark, data_dir).select("post_id", "location")
    )


def country_lookup_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``country_lookup`` with the join-only strategy used when the gazetteer is too large to broadcast."""
    tagger = CountryTagger(
        read_table(spark, data_dir, "gazetteer"), max_broadcast_names=0
    )
    return tagger.tag(read_posts(spark, data_dir).select("post_id", "location"))


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that match no country and their frequency, to prioritize gazetteer additions."""
    return locations.find_unresolved_locations(
        read_posts(spark, data_dir), create_country_tagger(spark, data_dir)
    )


def ambiguous_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that match multiple countries, with their post counts."""
    return locations.find_ambiguous_locations(
        read_posts(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )


def misspelled_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases from unresolved locations at edit distance 1 from a place name."""
    return locations.find_misspelled_locations(
        read_posts(spark, data_dir), create_country_tagger(spark, data_dir)
    )


def gazetteer_merge_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending gazetteer changes, retag the stored posts, and return locations whose country changed."""
    scratch_dir = create_scratch_folder(spark, "retag")
    tagged_posts = TaggedPosts(scratch_dir / "posts")
    tagged_posts.fill(
        read_posts(spark, data_dir).select("post_id", "location"),
        create_country_tagger(spark, data_dir),
    )
    gazetteer, changes = (
        read_table(spark, data_dir, table)
        for table in ("gazetteer", "gazetteer_changes")
    )
    return tagged_posts.apply_changes(gazetteer, changes, scratch_dir / "gazetteer")


def author_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's country history as contiguous, non-overlapping validity intervals."""
    return build_country_history(read_tagged_posts(spark, data_dir))


def country_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gazetteer rule's precision and recall per country against manually labeled locations."""
    return locations.rule_accuracy(
        read_table(spark, data_dir, "location_labels"),
        create_country_tagger(spark, data_dir),
    )
