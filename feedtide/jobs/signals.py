"""Hashtag rankings and volume alerts, derived from sliding-window counts as the windows close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedtide.operators.ordered import rank_top
from feedtide.operators.panels import TOP_LIMIT
from feedtide.operators.trends import country_counts, non_null_hashtag_uses
from feedtide.operators.windows import SLIDING, Windows, window_counts
from feedtide.storage.batch_log import BatchLog
from feedtide.storage.files import SharedPath
from feedtide.storage.versioned import VersionedTable
from feedtide.streaming.sinks import EmittedWindows, windows_sink

# The count at which the dashboard turns red.
RED_THRESHOLD = 80

_RANKING_SCHEMA = "window_start timestamp, window_end timestamp, rank_no bigint, hashtag string, num bigint"
_LEVEL_SCHEMA = "country string, window_end timestamp, level string"
_ALERT_SCHEMA = "country string, window_end timestamp, num bigint, level string, previous_level string"


class RankingHistory:
    """The top hashtags per window, appended once when the window closes."""

    def __init__(self, path: SharedPath, limit: int = TOP_LIMIT):
        self._limit = limit
        self._rankings = BatchLog(path, _RANKING_SCHEMA)

    def sink(self, posts: DataFrame, windows: Windows = SLIDING) -> DataStreamWriter:
        """Return a stream writer that counts and ranks the hashtags in ``posts``."""
        hashtag_uses = non_null_hashtag_uses(
            windows.watermarked(posts.select("event_time", "hashtags"))
        )
        return windows_sink(window_counts(hashtag_uses, windows, ["hashtag"]), self.add)

    def add(self, batch: EmittedWindows) -> None:
        """Rank and append hashtag counts. A window closes in a single batch, which contains all its hashtags."""
        ranked = rank_top(
            batch.counts, [F.desc("num"), "hashtag"], self._limit, ["window_start"]
        )
        self._rankings.append(ranked, batch.batch_id)

    def read(self) -> DataFrame:
        return self._rankings.read()


class VolumeAlerts:
    """Records an alert for each country's first window and whenever its count crosses the threshold."""

    def __init__(self, path: SharedPath, threshold: int = RED_THRESHOLD):
        self._threshold = threshold
        self._alerts = BatchLog(path / "alerts", _ALERT_SCHEMA)
        self._levels = VersionedTable(path / "levels")
        self._levels.create(_LEVEL_SCHEMA)

    def sink(self, posts: DataFrame, windows: Windows = SLIDING) -> DataStreamWriter:
        """Return a stream writer that counts country-tagged posts and alerts on threshold crossings."""
        return windows_sink(country_counts(posts, windows), self.add)

    def add(self, batch: EmittedWindows) -> None:
        """Process country counts. Levels are updated only after the alerts are written, so retries are safe."""
        level = F.when(F.col("num") >= self._threshold, "red").otherwise("green")
        alerts = (
            batch.counts.select("country", "window_end", "num", level.alias("level"))
            .unionByName(self._levels.read(), allowMissingColumns=True)
            .withColumn(
                "previous_level",
                F.lag("level").over(
                    Window.partitionBy("country").orderBy("window_end")
                ),
            )
            .filter(
                F.col("num").isNotNull()
                & ~F.col("level").eqNullSafe(F.col("previous_level"))
            )
        )
        self._alerts.append(alerts, batch.batch_id)
        changes = self._alerts.read(batch.batch_id).select(
            "country", "window_end", "level"
        )
        self._levels.merge(changes, _get_latest_levels, batch.batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _get_latest_levels(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.union(changes)
        .groupBy("country")
        .agg(
            F.max("window_end").alias("window_end"),
            F.max_by("level", "window_end").alias("level"),
        )
    )
