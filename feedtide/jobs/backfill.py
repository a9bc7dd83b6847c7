"""Backfill the history of the five trend counts from stored posts, by date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.time import DAY, MINUTE, utc_date
from feedtide.jobs.checks import require_empty
from feedtide.operators.countries import TRACKED_COUNTRY
from feedtide.operators.trends import (
    COUNTRIES,
    PER_MINUTE,
    TOTALS,
    pre_aggregate,
    union_counts,
    trend_counts,
)
from feedtide.operators.windows import SLIDING, Windows, filter_created_between
from feedtide.storage.files import SharedPath
from feedtide.storage.scratch import MaterializedFrame
from feedtide.storage.versioned import VersionedTable


def get_history_table(path: SharedPath) -> VersionedTable:
    """Return the history table, partitioned by UTC window start date and result table."""
    return VersionedTable(path, ["window_date", "result_table"])


def backfill(
    posts: DataFrame,
    history: VersionedTable,
    dates: Sequence[date] | None = None,
    country: str = TRACKED_COUNTRY,
    windows: Windows = SLIDING,
) -> None:
    """Recompute counts from country-tagged posts and overwrite the given dates, or the entire history.

    Posts are read once and filtered to the range that the dates require. Nothing is written unless
    the totals reconcile.
    """
    if dates:
        first_day_start, last_day_start = (
            (day - date(1970, 1, 1)).days * DAY for day in (min(dates), max(dates))
        )
        posts = filter_created_between(
            posts, first_day_start, last_day_start + DAY + windows.size
        )
    pre_aggregated = MaterializedFrame(pre_aggregate(posts, country, windows))
    counts = union_counts(trend_counts(pre_aggregated.rows, country, windows))
    check_totals(counts, windows)

    dated_counts = counts.select(
        "result_table",
        utc_date("window_start").alias("window_date"),
        *counts.columns[1:],
    )
    if dates is None:
        history.overwrite(dated_counts)
    else:
        history.replace_partitions(
            dated_counts.filter(F.col("window_date").isin(list(dates))), dates
        )
    pre_aggregated.discard()


def check_totals(counts: DataFrame, windows: Windows = SLIDING) -> None:
    """Check that each window total in the unioned counts equals both its per-country and per-minute sums."""
    table = F.col("result_table")
    window_counts = counts.filter(table.isin(TOTALS.name, COUNTRIES.name)).select(
        "result_table", "window_start", "num"
    )
    breakdown_tables = [COUNTRIES.name]
    if windows.slide % MINUTE == 0:
        minute_counts = counts.filter(table == PER_MINUTE.name)
        window_counts = window_counts.union(
            minute_counts.select(
                "result_table", windows.holding("window_start")["start"], "num"
            )
        )
        breakdown_tables.append(PER_MINUTE.name)
    sums = window_counts.groupBy("window_start").agg(
        *(
            F.sum(F.when(table == name, F.col("num")).otherwise(0)).alias(name)
            for name in (TOTALS.name, *breakdown_tables)
        )
    )
    is_mismatch = F.least(TOTALS.name, *breakdown_tables) != F.greatest(
        TOTALS.name, *breakdown_tables
    )
    require_empty(
        sums.filter(is_mismatch), "counts do not add up to their window's total"
    )
