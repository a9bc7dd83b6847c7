"""Dashboard panel queries over the result tables or stored posts, and queries over panel requests.

Times are epoch seconds. If ``as_of`` is omitted, it defaults to the maximum event time in the data, which
requires a full scan of the event times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.time import MINUTE, timestamp_literal
from feedtide.jobs.dashboard import run_pipeline, build_panels, update_tables
from feedtide.jobs.ingest import DELETE_TOPIC, POST_TOPIC
from feedtide.operators import panels
from feedtide.operators.countries import TRACKED_COUNTRY
from feedtide.operators.requests import headlines_as_of, range_totals
from feedtide.operators.trends import (
    COUNTRIES,
    country_counts,
    hashtag_uses,
    minute_counts,
)
from feedtide.operators.windows import (
    SLIDING,
    filter_created_between,
    is_closed,
    latest_time,
    latest_closed_window_counts,
)
from feedtide.plans.support import (
    captured_topic,
    create_country_tagger,
    read_tagged_posts,
    trend_settings,
)
from feedtide.sources.tables import read_table, read_timed_posts, stream_table
from feedtide.sources.topics import FolderTopic
from feedtide.storage.results import FolderStore, ResultStore
from feedtide.storage.scratch import MaterializedFrame, create_scratch_folder


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: int | None = None,
    range_from: int | None = None,
    range_to: int | None = None,
) -> DataFrame:
    """Populate the five result tables from the topic and build all panels from them as of the same time."""
    scratch_dir = create_scratch_folder(spark, "dashboard")
    settings = trend_settings(spark, data_dir)
    store = FolderStore(scratch_dir / "tables")
    tagger = create_country_tagger(spark, data_dir)
    max_event_time = update_tables(
        captured_topic(data_dir), tagger, store, scratch_dir / "state", settings
    )
    return build_panels(
        store, max_event_time if as_of is None else as_of, range_from, range_to
    )


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from feed to panels: filter, publish, parse, tag, count, store and serve."""
    scratch_dir = create_scratch_folder(spark, "system")
    return run_pipeline(
        stream_table(spark, data_dir, "posts", spread=True),
        stream_table(spark, data_dir, "delete_notices"),
        FolderTopic(str(scratch_dir / POST_TOPIC)),
        FolderTopic(str(scratch_dir / DELETE_TOPIC)),
        create_country_tagger(spark, data_dir),
        FolderStore(scratch_dir / "tables"),
        scratch_dir / "state",
        settings=trend_settings(spark, data_dir, "posts"),
    )


def headline_count(
    spark: SparkSession, data_dir: str, as_of: int | None = None
) -> DataFrame:
    """Return the post count for the latest closed window."""
    as_of = _resolve_as_of(spark, data_dir, as_of)
    return panels.headline(
        latest_closed_window_counts(read_timed_posts(spark, data_dir), as_of), as_of
    )


def minute_series(
    spark: SparkSession,
    data_dir: str,
    range_from: int | None = None,
    range_to: int | None = None,
) -> DataFrame:
    """Count posts per minute over a time range, which defaults to the last hour."""
    range_to = _resolve_as_of(spark, data_dir, range_to) or 0
    range_from = range_to - panels.DEFAULT_RANGE if range_from is None else range_from
    posts = filter_created_between(
        read_timed_posts(spark, data_dir), range_from, range_to + MINUTE
    )
    return panels.series(minute_counts(posts), range_from, range_to)


def top_countries(
    spark: SparkSession, data_dir: str, as_of: int | None = None
) -> DataFrame:
    """Return the top 20 countries by post count in the latest closed window."""
    as_of = _resolve_as_of(spark, data_dir, as_of)
    return panels.top_labels(
        latest_closed_window_counts(
            read_tagged_posts(spark, data_dir), as_of, keys=["country"]
        ),
        "country",
    )


def hashtag_ranking(
    spark: SparkSession, data_dir: str, as_of: int | None = None
) -> DataFrame:
    """Rank all hashtags by count in the latest closed window that contains any."""
    return _rank_hashtags(
        read_timed_posts(spark, data_dir), _resolve_as_of(spark, data_dir, as_of)
    )


def country_hashtag_ranking(
    spark: SparkSession,
    data_dir: str,
    country: str = TRACKED_COUNTRY,
    as_of: int | None = None,
) -> DataFrame:
    """Rank hashtags from authors in ``country`` by count in the latest closed window that contains any."""
    posts = read_tagged_posts(spark, data_dir).filter(F.col("country") == country)
    return _rank_hashtags(posts, _resolve_as_of(spark, data_dir, as_of))


def _resolve_as_of(spark: SparkSession, data_dir: str, as_of: int | None) -> int | None:
    return latest_time(read_timed_posts(spark, data_dir)) if as_of is None else as_of


def _rank_hashtags(posts: DataFrame, as_of: int | None) -> DataFrame:
    return panels.label_ranking(
        latest_closed_window_counts(hashtag_uses(posts), as_of, keys=["hashtag"]),
        "hashtag",
        as_of,
    )


def result_table_save_modes(
    spark: SparkSession,
    data_dir: str,
    store: ResultStore | None = None,
    table: str = COUNTRIES.name,
) -> DataFrame:
    """Write country counts for all closed windows, overwrite with the latest, append open windows, and read back."""
    store = store or FolderStore(create_scratch_folder(spark, "tables"))
    is_closed_window = is_closed(
        SLIDING, latest_time(read_timed_posts(spark, data_dir))
    )
    counts = MaterializedFrame(
        country_counts(read_tagged_posts(spark, data_dir)),
        newest=F.max(F.when(is_closed_window, F.unix_seconds("window_end"))),
    )
    is_latest_closed = F.col("window_end") == timestamp_literal(
        counts.figures["newest"]
    )
    for predicate, mode in (
        (is_closed_window, "overwrite"),
        (is_latest_closed, "overwrite"),
        (~is_closed_window, "append"),
    ):
        store.write(table, COUNTRIES.stored_form(counts.rows.filter(predicate)), mode)
    return store.read(table)


def request_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for each per-minute series request over its requested time range."""
    return range_totals(
        read_timed_posts(spark, data_dir),
        _read_panel_requests(spark, data_dir, "minute_series"),
    )


def headline_as_of_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time headline count for each request, alongside the final count including late posts."""
    return headlines_as_of(
        read_timed_posts(spark, data_dir),
        _read_panel_requests(spark, data_dir, "headline_count"),
    )


def _read_panel_requests(spark: SparkSession, data_dir: str, panel: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_requests").filter(F.col("panel") == panel)
