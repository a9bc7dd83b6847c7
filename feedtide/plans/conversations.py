"""Queries for reply threads, account ranking, contact-based country inference and retweet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators import conversations
from feedtide.operators.retweets import trace_retweets
from feedtide.plans.support import create_country_tagger
from feedtide.sources.tables import read_posts, read_timed_posts


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its thread root, reply depth and thread size."""
    return conversations.build_threads(read_posts(spark, data_dir))


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank over the mention graph."""
    return conversations.rank_accounts(read_posts(spark, data_dir))


def country_by_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's country, inferring it from their contacts when their location does not resolve to one."""
    return conversations.infer_countries_from_contacts(
        read_posts(spark, data_dir), create_country_tagger(spark, data_dir)
    )


def retweet_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retweeted message with its source post, reach and peak window."""
    return trace_retweets(read_timed_posts(spark, data_dir))
