"""Test idempotent and atomic table writes, result stores, and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedtide.plans.dashboard import result_table_save_modes
from feedtide.storage.batch_log import BatchLog
from feedtide.storage.results import FolderStore, JdbcStore
from feedtide.storage.scratch import (
    MaterializedFrame,
    create_scratch_folder,
    shared_root,
)
from feedtide.storage.versioned import VersionedTable, _Manifest
from tests.building import make_df, to_utc_datetime
from tests.comparing import collect_rows

SCHEMA = "day date, num bigint"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def add_up(stored, changes):
    return stored.union(changes).groupBy("day").agg(F.sum("num").alias("num"))


def create_failing_df(spark):
    return spark.range(9).select(
        F.lit(MONDAY).alias("day"),
        F.raise_error(F.lit("broken")).cast("long").alias("num"),
    )


def list_parquet_files(folder) -> set[Path]:
    return set(Path(str(folder)).rglob("*.parquet"))


def test_table_can_be_overwritten_from_itself(spark, folder):
    table = VersionedTable(folder)
    table.overwrite(make_df(spark, [(MONDAY, 1)], SCHEMA))
    snapshot_df = table.read()
    table.overwrite(table.read().withColumn("num", F.col("num") + 1))
    assert collect_rows(VersionedTable(folder).read()) == [(MONDAY, 2)]
    assert collect_rows(snapshot_df) == [(MONDAY, 1)]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, folder):
    VersionedTable(folder, ["day"]).merge(
        make_df(spark, [(MONDAY, 1), (TUESDAY, 1)], SCHEMA), add_up, delivery=2
    )
    files_before = list_parquet_files(folder)
    changes = make_df(spark, [(TUESDAY, 5)], SCHEMA)
    assert VersionedTable(folder, ["day"]).merge(changes, add_up, delivery=1)
    assert not VersionedTable(folder, ["day"]).merge(changes, add_up, delivery=1)
    assert {file.parent.name for file in list_parquet_files(folder) - files_before} == {
        f"day={TUESDAY}"
    }
    assert collect_rows(VersionedTable(folder).read()) == [(MONDAY, 1), (TUESDAY, 6)]


def test_partition_is_compacted_only_after_reaching_max_parts(spark, folder):
    table = VersionedTable(folder, ["day"])
    for expected_counts in ([1], [1, 1], [3], [1, 3]):
        table.merge(make_df(spark, [(MONDAY, 1)], SCHEMA), add_up, max_parts=2)
        assert collect_rows(table.read()) == [(MONDAY, num) for num in expected_counts]


def test_manifest_stores_applied_delivery_ids_compactly():
    manifest = _Manifest()
    applied_ids = [*range(3_600, 3_600 * 20_000, 3_600), 7, 5, 3, 100]
    for delivery_id in applied_ids:
        assert not manifest.has_applied(delivery_id)
        manifest.deliveries = manifest.deliveries_and(delivery_id)
    assert len(manifest.deliveries) == 3
    assert all(map(manifest.has_applied, applied_ids)) and not any(
        map(manifest.has_applied, [0, 1, 4, 101, 3_601])
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, folder):
    table = VersionedTable(folder)
    table.overwrite(make_df(spark, [(MONDAY, 1)], SCHEMA))
    with pytest.raises(Exception, match="broken"):
        table.merge(create_failing_df(spark), add_up, delivery=1)
    assert collect_rows(table.read()) == [(MONDAY, 1)]
    assert table.merge(make_df(spark, [(MONDAY, 1)], SCHEMA), add_up, delivery=1)
    assert collect_rows(table.read()) == [(MONDAY, 2)]


def test_second_concurrent_commit_fails(spark, folder):
    def merge_with_concurrent_write(stored, changes):
        VersionedTable(folder).overwrite(make_df(spark, [(MONDAY, 1)], SCHEMA))
        return changes

    with pytest.raises(FileExistsError):
        VersionedTable(folder).merge(
            make_df(spark, [(MONDAY, 2)], SCHEMA), merge_with_concurrent_write
        )
    assert collect_rows(VersionedTable(folder).read()) == [(MONDAY, 1)]


def test_run_deletes_only_its_own_stale_files_and_lists_other_unused_folders(
    spark, folder
):
    VersionedTable(folder, ["day"]).overwrite(
        make_df(spark, [(MONDAY, 1), (TUESDAY, 1)], SCHEMA)
    )
    first_run_files = list_parquet_files(folder)
    table = VersionedTable(folder, ["day"], kept_versions=1)
    for num in (2, 3, 4):
        table.replace_partitions(make_df(spark, [(TUESDAY, num)], SCHEMA), [TUESDAY])
    assert (
        first_run_files < list_parquet_files(folder)
        and len(list_parquet_files(folder) - first_run_files) == 1
    )
    stale_folders = {
        str(file.parent) for file in first_run_files if str(TUESDAY) in str(file)
    }
    assert {str(unused) for unused in table.unused_folders()} == stale_folders
    assert collect_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 4)]


def test_batch_log_append_is_atomic_and_idempotent(spark, folder):
    log = BatchLog(folder, SCHEMA)
    with pytest.raises(Exception, match="broken"):
        log.append(create_failing_df(spark), 0)
    assert collect_rows(log.read()) == []
    assert log.append(make_df(spark, [(MONDAY, 1)], SCHEMA), 0)
    reopened_log = BatchLog(folder, SCHEMA)
    assert not reopened_log.append(make_df(spark, [(MONDAY, 1)], SCHEMA), 0)
    assert reopened_log.append(make_df(spark, [(TUESDAY, 2)], SCHEMA), 1)
    assert collect_rows(log.read()) == [(MONDAY, 1), (TUESDAY, 2)]
    reopened_log.discard_through(1)
    assert collect_rows(log.read()) == [(MONDAY, 1)]


@pytest.fixture
def database(spark, tmp_path):
    """Return a JDBC store backed by an embedded in-memory Derby database, using dummy credentials."""
    return JdbcStore(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", "tester", "made-up"
    )


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_store_preserves_values_and_types_on_append_and_overwrite(
    spark, folder, database, kind
):
    store = database if kind == "database" else FolderStore(folder)
    schema = "num long, start timestamp, hashtag string"
    store.create("counts", make_df(spark, [], schema))
    assert collect_rows(store.read("counts")) == []
    store.write(
        "counts",
        make_df(spark, [(1, to_utc_datetime(0), "replaced")], schema),
        "append",
    )
    store.write(
        "counts",
        make_df(spark, [(2**62 + 1, to_utc_datetime(60), "мир 𝐀")], schema),
        "overwrite",
    )
    store.write(
        "counts", make_df(spark, [(3, to_utc_datetime(120), None)], schema), "append"
    )
    store.create("counts", make_df(spark, [], schema))
    assert collect_rows(store.read("counts")) == [
        (3, 120, None),
        (2**62 + 1, 60, "мир 𝐀"),
    ]
    assert (
        kind == "folder"
        or store.read("counts").select(F.spark_partition_id()).distinct().count() == 2
    )
    with pytest.raises(ValueError, match="save mode"):
        store.write("counts", make_df(spark, [], schema), "ignore")


def test_jdbc_and_folder_stores_return_same_windowed_counts(spark, odd_dir, database):
    folder_rows = collect_rows(result_table_save_modes(spark, odd_dir))
    assert (
        collect_rows(result_table_save_modes(spark, odd_dir, database))
        == folder_rows
        != []
    )


def test_scratch_storage_uses_shared_checkpoint_dir(spark):
    materialized = MaterializedFrame(spark.range(5), greatest=F.max("id"))
    assert (materialized.count, materialized.figures["greatest"]) == (5, 4)
    for path in (materialized.path, str(create_scratch_folder(spark, "test"))):
        assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    materialized.discard()
    assert not Path(materialized.path).exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
