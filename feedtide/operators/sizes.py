"""Size checks that guard every broadcast. Callers provide a fallback for data that is too large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INDEX_ENTRIES_SETTING = "spark.feedtide.maxIndexEntries"

# Together these limit a broadcast index to about 100 MB of text.
_DEFAULT_MAX_INDEX_ENTRIES = 200_000
_MAX_ENTRY_BYTES = 512


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a batch DataFrame without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def within_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def collect_if_small(
    df: DataFrame, max_entries: int | None = None
) -> list[tuple] | None:
    """Collect a flat DataFrame without nulls, or return None if it has too many rows or an oversized row.

    ``max_entries`` defaults to the session setting. At most ``max_entries + 1`` rows are fetched to the
    driver, even when the table exceeds the limit.
    """
    if max_entries is None:
        max_entries = int(
            df.sparkSession.conf.get(
                MAX_INDEX_ENTRIES_SETTING, str(_DEFAULT_MAX_INDEX_ENTRIES)
            )
        )
    size_ok = (
        sum(
            F.octet_length(name)
            for name, data_type in df.dtypes
            if data_type == "string"
        )
        <= _MAX_ENTRY_BYTES
    )
    masked_df = df.select(
        *(F.when(size_ok, F.col(name)).alias(name) for name in df.columns)
    )
    table = masked_df.limit(max_entries + 1).toArrow()
    if table.num_rows > max_entries or table.column(0).null_count:
        return None
    return list(zip(*(column.to_pylist() for column in table.columns)))
