"""Shared fixtures for the local Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedtide.operators.countries import CountryTagger
from feedtide.operators.sizes import MAX_INDEX_ENTRIES_SETTING
from feedtide.operators.skew import HOT_KEY_ROWS_SETTING
from feedtide.session import open_session
from feedtide.sources.tables import table_schema
from feedtide.storage.files import SharedPath
from tests.building import GAZETTEER, make_df, write_tables
from tests.odd_feed import odd_tables

# Spark's fixed overhead dominates on tiny inputs. These settings reduce it without affecting query plans.
LOW_OVERHEAD_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={root} -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
    }
    session = open_session(
        "feedtide-tests", "local[8, 2]", LOW_OVERHEAD_SETTINGS | settings
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """A session that forces large-table code paths by disabling broadcasts and lowering the hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MAX_INDEX_ENTRIES_SETTING, "0")
    session.conf.set(HOT_KEY_ROWS_SETTING, "3")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory containing the edge-case tables from ``tests.odd_feed``."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture(scope="session")
def tagger(spark: SparkSession) -> CountryTagger:
    return CountryTagger(make_df(spark, GAZETTEER, table_schema("gazetteer")))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))
