"""Event times and UTC periods.

All calculations use epoch seconds, so results do not depend on the session time zone or on
daylight saving time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The last millisecond of 2099. Greater values are in the wrong unit or are placeholders.
MAX_VALID_EPOCH_MILLIS = 4_102_444_799_999


def is_valid_epoch_millis(millis: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1970 to 2099."""
    return millis.between(0, MAX_VALID_EPOCH_MILLIS)


def event_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, or null if out of range."""
    return F.when(
        is_valid_epoch_millis(millis), F.timestamp_seconds(F.floor(millis / 1000))
    )


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the period containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(index * seconds)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its period."""
    return period_start(period_index(time, seconds), seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_index(time, HOUR), F.lit(24)).cast("int")


def timestamp_literal(epoch_seconds: int | None) -> Column:
    """Create a timestamp literal from epoch seconds."""
    return F.timestamp_seconds(F.lit(epoch_seconds).cast("long"))
