"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This lets them survive executor loss, truncates
the lineage of iterative jobs, and gives the optimizer accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedtide.session import is_local
from feedtide.storage.files import OwnedPath, SharedPath


def shared_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedtide-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedPath:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = shared_root(spark).fresh(f"feedtide-{purpose}")
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    return scratch_dir


class MaterializedFrame:
    """A DataFrame materialized to a scratch directory, with metrics observed during the write.

    ``rows`` reads the data back, ``count`` is the row count, and ``figures`` holds the value of each
    aggregate passed as a keyword argument. When used as a context manager, it deletes the data on exit.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "step")
        self.path = str(self._folder / "rows")
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        rows.observe(
            observation, F.count("*").alias("count"), *metric_cols
        ).write.parquet(self.path)
        self.figures = observation.get
        self.count: int = self.figures["count"]
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the materialized data early. Call only when ``rows`` is no longer needed."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so downstream plans can reuse it without recomputation."""
    return MaterializedFrame(rows).rows


def read_materialized_steps(steps: list[MaterializedFrame]) -> DataFrame:
    """Read materialized steps that share a schema in a single scan."""
    first_df = steps[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(step.path for step in steps)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
