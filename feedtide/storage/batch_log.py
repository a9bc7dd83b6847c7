"""An append-only Parquet table with exactly-once writes keyed by batch ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedtide.storage.files import OwnedPath, SharedPath


class BatchLog:
    """A log that commits each batch atomically to its own directory.

    Spark retries the last micro-batch after a failure. If the batch directory already exists, the
    batch is skipped. Otherwise, none of its rows have been visible to readers.
    """

    def __init__(self, log_dir: SharedPath, schema: StructType | str):
        self._folder = log_dir
        self._schema = schema
        self._appended: dict[int, OwnedPath] = {}
        log_dir.make_folder()

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch unless it already exists. Return whether it was written."""
        batch_dir = self._batch_folder(batch_id)
        if batch_dir.exists():
            return False
        # Spark's readers skip names that start with an underscore.
        staging_dir = self._folder.fresh("_pending")
        df.write.parquet(str(staging_dir))
        self._appended[batch_id] = staging_dir.move_to(batch_dir)
        return True

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches, or only the given batch."""
        path = self._folder if batch_id is None else self._batch_folder(batch_id)
        return path.spark.read.schema(self._schema).parquet(
            str(path), recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream all rows, including those appended later."""
        reader = self._folder.spark.readStream.schema(self._schema)
        return reader.parquet(str(self._folder), recursiveFileLookup=True)

    def discard_through(self, batch_id: int) -> None:
        """Delete the batches appended by this instance, up to and including ``batch_id``."""
        for appended_id in list(self._appended):
            if appended_id <= batch_id:
                self._appended.pop(appended_id).remove()

    def _batch_folder(self, batch_id: int) -> SharedPath:
        return self._folder / f"batch-{batch_id:012d}"
