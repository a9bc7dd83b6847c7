"""A versioned Parquet table that can be rewritten while it is being read.

An in-place overwrite deletes the only copy before the new one exists, and cannot read from the table
it replaces. Instead, each change is written to a new directory and committed with a small manifest
listing the table's directories. Only one writer is supported at a time; a concurrent writer fails.
"""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedtide.storage.files import OwnedPath, SharedPath
from feedtide.storage.scratch import cached

Combine = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    # Maps each active data directory, relative to the table root, to its partition value.
    folders: dict[str, str | None] = field(default_factory=dict)
    # Applied batch IDs, encoded as [start, stop, step] ranges. Evenly spaced IDs need only one range.
    deliveries: list[list[int]] = field(default_factory=list)

    @property
    def file(self) -> str:
        return f"_manifests/{self.version:012d}.json"

    def paths(self) -> set[str]:
        """Return all paths referenced by this version, relative to the table root."""
        return {
            self.file,
            *self.folders,
            *(path.split("/")[0] for path in self.folders),
        }

    def outside(self, partitions: Iterable[object]) -> dict[str, str | None]:
        excluded_values = {str(value) for value in partitions}
        return {
            path: value
            for path, value in self.folders.items()
            if value not in excluded_values
        }

    def has_applied(self, delivery: int) -> bool:
        return any(delivery in range(*id_range) for id_range in self.deliveries)

    def deliveries_and(self, delivery: int | None) -> list[list[int]]:
        if delivery is None:
            return self.deliveries
        for start, stop, step in self.deliveries[-1:]:
            if stop == start + step:
                stop, step = delivery, delivery - start
            if stop == delivery:
                return [*self.deliveries[:-1], [start, stop + step, step]]
        return [*self.deliveries, [delivery, delivery + 1, 1]]


class VersionedTable:
    """A table that commits every change atomically.

    ``partition_by`` lists the partition columns. The first must be a non-null date or integer, and
    sets the granularity at which ``replace_partitions`` and ``merge`` rewrite data.

    The last ``kept_versions`` versions are retained so in-flight reads can finish. Older data is deleted
    if this instance wrote it. Stale data from other runs is only reported, by ``unused_folders``.
    """

    def __init__(
        self,
        table_dir: SharedPath,
        partition_by: Iterable[str] = (),
        kept_versions: int = 3,
    ):
        self._folder = table_dir
        self._partition_by = list(partition_by)
        self._readable: deque[_Manifest] = deque(maxlen=kept_versions)
        self._written: dict[str, OwnedPath] = {}

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, or 0 if the table does not exist."""
        return self._current().version

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(_Manifest(1, parsed_schema.jsonValue()))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        manifest = self._current()
        if not manifest.version:
            raise FileNotFoundError(f"there is no table at {self._folder}")
        return self._read(manifest.folders, StructType.fromJson(manifest.schema))

    def deliveries(self) -> list[int]:
        """Return the batch IDs applied by ``merge``, in ascending order."""
        return sorted(
            batch_id
            for id_range in self._current().deliveries
            for batch_id in range(*id_range)
        )

    def unused_folders(self) -> list[SharedPath]:
        """List directories not referenced by the current version, for a retention process to delete."""
        manifest = self._current()
        referenced_paths = manifest.paths()
        data_dirs = [
            name for name in self._folder.names() if name.startswith("table_version=")
        ]
        for version_dir in referenced_paths.intersection(data_dirs).difference(
            manifest.folders
        ):
            data_dirs += [
                f"{version_dir}/{name}"
                for name in (self._folder / version_dir).names()
                if "=" in name
            ]
        return [
            self._folder / path
            for path in sorted(data_dirs)
            if path not in referenced_paths
        ]

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        self._write(self._current(), df, kept={})

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        manifest = self._current()
        self._write(manifest, df, kept=manifest.folders)

    def replace_partitions(self, df: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite only the given partitions. All rows in ``df`` must belong to those partitions."""
        manifest = self._current()
        self._write(manifest, df, kept=manifest.outside(partitions))

    def merge(
        self,
        changes_df: DataFrame,
        combine: Combine,
        delivery: int | None = None,
        max_parts: int = 1,
    ) -> bool:
        """Replace the partitions affected by ``changes_df`` with ``combine(existing_df, changes_df)``.

        A partition with fewer than ``max_parts`` parts is not rewritten: its changes are appended as a new part,
        and readers combine the parts (merge-on-read). Most merges therefore process only the changed rows.

        ``changes_df`` must match the table schema. The batch ID ``delivery``, if given, is committed in the
        same manifest as its rows, making retries idempotent. Returns whether the changes were applied.
        """
        manifest = self._current()
        if delivery is not None and manifest.has_applied(delivery):
            return False
        to_rewrite = {
            value
            for value, count in Counter(manifest.folders.values()).items()
            if count >= max_parts
        }
        can_prune_partitions = self._partition_by and to_rewrite
        with cached(changes_df) if can_prune_partitions else nullcontext():
            if can_prune_partitions:
                to_rewrite &= set(map(str, self._partitions_of(changes_df)))
            retained_dirs = {
                path: value
                for path, value in manifest.folders.items()
                if value not in to_rewrite
            }
            existing_df = self._read(
                manifest.folders.keys() - retained_dirs.keys(), changes_df.schema
            )
            self._write(
                manifest, combine(existing_df, changes_df), retained_dirs, delivery
            )
        return True

    def _partitions_of(self, df: DataFrame) -> list[object]:
        """Return the distinct values of the first partition column."""
        return [
            value for (value,) in df.select(self._partition_by[0]).distinct().collect()
        ]

    def _current(self) -> _Manifest:
        manifest_dir = self._folder / "_manifests"
        filenames = [name for name in manifest_dir.names() if name.endswith(".json")]
        return (
            _Manifest(**json.loads((manifest_dir / filenames[-1]).read_text()))
            if filenames
            else _Manifest()
        )

    def _read(self, data_dirs: Iterable[str], schema: StructType) -> DataFrame:
        reader = self._folder.spark.read.schema(schema)
        paths = [str(self._folder / path) for path in sorted(data_dirs)]
        if paths:
            reader = reader.option("basePath", str(self._folder))
        return reader.parquet(*paths).select(*schema.names)

    def _write(
        self,
        manifest: _Manifest,
        df: DataFrame,
        kept: dict[str, str | None],
        delivery: int | None = None,
    ) -> None:
        version_dir = self._folder.fresh(f"table_version=v{manifest.version + 1}")
        df.write.partitionBy(*self._partition_by).parquet(str(version_dir))

        dir_name = str(version_dir).rpartition("/")[2]
        self._written[dir_name] = version_dir
        data_dirs = dict(kept) if self._partition_by else kept | {dir_name: None}
        for column in self._partition_by[:1]:
            for value in version_dir.partition_values(column):
                data_dirs[f"{dir_name}/{column}={value}"] = value
                self._written[f"{dir_name}/{column}={value}"] = (
                    version_dir / f"{column}={value}"
                )
        batch_id_ranges = manifest.deliveries_and(delivery)
        self._publish(
            _Manifest(
                manifest.version + 1, df.schema.jsonValue(), data_dirs, batch_id_ranges
            )
        )

    def _publish(self, manifest: _Manifest) -> None:
        staging_file = (self._folder / "_manifests").fresh("pending")
        staging_file.write_text(json.dumps(asdict(manifest)))
        self._written[manifest.file] = staging_file.move_to(
            self._folder / manifest.file
        )

        self._readable.append(manifest)
        for expired_path in set(self._written).difference(
            *(retained.paths() for retained in self._readable)
        ):
            self._written.pop(expired_path).remove()
