"""Refresh the dashboard from the result tables, or run the end-to-end pipeline from the feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import timestamp_literal
from feedtide.jobs.ingest import build_ingest_job
from feedtide.jobs.trend_tables import (
    DEFAULT_SETTINGS,
    StoredOutput,
    TrendSettings,
    read_stored_counts,
    build_trend_job,
)
from feedtide.operators import panels
from feedtide.operators.countries import CountryTagger
from feedtide.operators.keywords import TRACKED_KEYWORDS
from feedtide.operators.ordered import rank_all
from feedtide.operators.trends import (
    COUNTRIES,
    COUNTRY_HASHTAGS,
    HASHTAGS,
    PER_MINUTE,
    TOTALS,
)
from feedtide.sources.topics import Topic, WritableTopic
from feedtide.storage.files import SharedPath
from feedtide.storage.results import ResultStore
from feedtide.streaming.monitoring import max_observed_event_time


def build_panels(
    store: ResultStore,
    as_of: int,
    range_from: int | None = None,
    range_to: int | None = None,
) -> DataFrame:
    """Return all five panels, one row per displayed value: ``panel``, ``row_no``, ``time``, ``label`` and ``num``.

    Times are epoch seconds. The range applies to the series, and defaults to the hour up to ``as_of``.
    """
    range_to = as_of if range_to is None else range_to
    range_from = range_to - panels.DEFAULT_RANGE if range_from is None else range_from
    counts = read_stored_counts(store)
    now = timestamp_literal(as_of)
    panel_dfs = [
        _format_panel(
            "headline_count", panels.headline(counts[TOTALS], as_of), now, None, "value"
        ),
        _format_panel(
            "minute_series",
            panels.series(counts[PER_MINUTE], range_from, range_to),
            "time",
            None,
            "value",
        ),
        _format_panel(
            "top_countries",
            panels.top_labels(counts[COUNTRIES], "country"),
            now,
            "value",
            "metric",
        ),
        _format_panel("hashtag_ranking", counts[HASHTAGS], now, "hashtag", "num"),
        _format_panel(
            "country_hashtag_ranking", counts[COUNTRY_HASHTAGS], now, "hashtag", "num"
        ),
    ]
    return rank_all(
        reduce(DataFrame.union, panel_dfs),
        ["time", *panels.ranking_order("num", "label")],
        ["panel"],
    ).select("panel", F.col("rank_no").alias("row_no"), "time", "label", "num")


def _format_panel(
    panel: str,
    df: DataFrame,
    time_col: Column | str,
    label_col: str | None,
    value_col: str,
) -> DataFrame:
    return df.select(F.lit(panel), time_col, label_col or F.lit(None), value_col).toDF(
        "panel", "time", "label", "num"
    )


def update_tables(
    topic: Topic,
    tagger: CountryTagger,
    store: ResultStore,
    state_dir: SharedPath,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> int:
    """Update the result tables from the topic and return their high-water mark in epoch seconds.

    This is the later of the latest event time in this run and the latest stored minute.
    """
    latest_event_time = max_observed_event_time(
        build_trend_job(
            topic, tagger, StoredOutput(store), state_dir, settings
        ).catch_up()
    )
    latest_minute = (
        store.read(PER_MINUTE.name)
        .agg(F.unix_seconds(F.max("window_start")))
        .first()[0]
    )
    return max(latest_event_time or 0, latest_minute or 0)


def run_pipeline(
    posts: DataFrame,
    notices: DataFrame,
    post_topic: WritableTopic,
    delete_topic: WritableTopic,
    tagger: CountryTagger,
    store: ResultStore,
    state_dir: SharedPath,
    keywords: Sequence[str] = TRACKED_KEYWORDS,
    settings: TrendSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish new feed records, update the result tables from the post topic, and return the panels."""
    build_ingest_job(
        posts, notices, post_topic, delete_topic, state_dir / "ingest", keywords
    ).catch_up()
    return build_panels(
        store, update_tables(post_topic, tagger, store, state_dir / "trends", settings)
    )
