"""Hashtag analytics: geographic distribution, author reach, co-occurrence and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs.reach import AuthorSketches
from feedtide.operators import cooccurrence, hashtags, sketches
from feedtide.plans.support import create_country_tagger, read_tagged_posts
from feedtide.sources.tables import read_posts, read_table, read_timed_posts
from feedtide.storage.scratch import create_scratch_folder


def hashtag_counts_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags per sliding window and country."""
    return hashtags.counts_by_country(read_tagged_posts(spark, data_dir))


def hashtag_counts_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags per sliding window, excluding redeliveries, deleted posts and retweets."""
    return hashtags.net_counts(
        read_timed_posts(spark, data_dir), read_table(spark, data_dir, "delete_notices")
    )


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags per window by growth relative to the preceding ten minutes."""
    return hashtags.find_rising_hashtags(read_timed_posts(spark, data_dir))


def distinctive_country_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most over-represented hashtags among each country's authors."""
    return hashtags.find_distinctive_hashtags(
        create_country_tagger(spark, data_dir).tag(read_posts(spark, data_dir))
    )


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags after normalizing case, width and Unicode form, and pick a display spelling for each."""
    return hashtags.spellings(read_posts(spark, data_dir))


def hashtag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's origin country and the time it took to reach each other country."""
    return hashtags.compute_country_spread(read_tagged_posts(spark, data_dir))


def hashtag_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct author count and the top author's share per hour and hashtag."""
    return hashtags.author_concentration(read_timed_posts(spark, data_dir))


def entity_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentioned accounts, linked hosts, media types and symbols per sliding window."""
    return hashtags.entity_counts(read_timed_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in posts, with their association strength."""
    return cooccurrence.count_hashtag_pairs(read_posts(spark, data_dir))


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags that frequently co-occur in posts."""
    return cooccurrence.cluster_hashtags(read_posts(spark, data_dir))


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's heavy-hitter hashtags in bounded memory."""
    return sketches.find_heavy_hitters(read_timed_posts(spark, data_dir))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct authors per hashtag from stored hourly sketches."""
    author_sketches = AuthorSketches(create_scratch_folder(spark, "author-summaries"))
    author_sketches.add_posts(read_timed_posts(spark, data_dir))
    return author_sketches.reach()
