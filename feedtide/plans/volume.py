"""Queries for post volume over time and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators import lateness, series
from feedtide.plans.support import read_tagged_posts
from feedtide.sources.tables import read_timed_posts


def zoom_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts at five time resolutions, per country and overall."""
    return series.count_by_zoom_level(read_tagged_posts(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the per-minute time series."""
    return series.find_outages(read_timed_posts(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute's post count against the preceding 30 minutes and report the hashtag with the largest increase."""
    return series.score_spikes(read_timed_posts(spark, data_dir))


def top_countries_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries per window, with each country's share and its rank ten minutes earlier."""
    return series.country_rank_history(read_tagged_posts(spark, data_dir))


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data that each candidate watermark delay would drop from the sliding-window counts."""
    return lateness.compute_delay_losses(read_timed_posts(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of post arrival delay per hour."""
    return lateness.delay_quantiles(read_timed_posts(spark, data_dir))
