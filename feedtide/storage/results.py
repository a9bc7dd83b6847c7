"""JDBC and file-based stores for dashboard result tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession

from feedtide.storage.files import SharedPath
from feedtide.storage.versioned import VersionedTable

SaveMode = Literal["overwrite", "append"]


class ResultStore(Protocol):
    """Interface for reading and writing named tables."""

    def create(self, table: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of a batch or streaming DataFrame, unless it exists."""

    def write(self, table: str, df: DataFrame, mode: SaveMode = "overwrite") -> None:
        """Overwrite or append to a table."""

    def read(self, table: str) -> DataFrame:
        """Read a table's current rows."""


class FolderStore:
    """Result tables stored as Parquet, with atomic writes."""

    def __init__(self, root_dir: SharedPath):
        self._folder = root_dir
        self._tables: dict[str, VersionedTable] = {}

    def create(self, table: str, template_df: DataFrame) -> None:
        self._table(table).create(template_df.schema)

    def write(self, table: str, df: DataFrame, mode: SaveMode = "overwrite") -> None:
        if _validate_save_mode(mode) == "overwrite":
            self._table(table).overwrite(df)
        else:
            self._table(table).append(df)

    def read(self, table: str) -> DataFrame:
        return self._table(table).read()

    def _table(self, name: str) -> VersionedTable:
        return self._tables.setdefault(name, VersionedTable(self._folder / name))


class JdbcStore:
    """Result tables stored in a database. Requires its JDBC driver on the classpath.

    An overwrite truncates the table rather than dropping it, preserving grants, indexes and views.
    It is not atomic: readers may see an empty or partially written table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        user: str | None = None,
        password: str | None = None,
        max_connections: int = 8,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._connections = max_connections
        jdbc_options = {
            "url": url,
            "user": user,
            "password": password,
            **(options or {}),
        }
        self._options = {
            key: value for key, value in jdbc_options.items() if value is not None
        }
        self._write_options = {
            "truncate": "true",
            "batchsize": "10000",
            "numPartitions": str(max_connections),
        }

    def create(self, table: str, template_df: DataFrame) -> None:
        self._save(table, self._spark.createDataFrame([], template_df.schema), "ignore")

    def write(self, table: str, df: DataFrame, mode: SaveMode = "overwrite") -> None:
        self._save(table, df, _validate_save_mode(mode))

    def read(self, table: str) -> DataFrame:
        """Read a table, using parallel connections if it has a string column, as ranking tables do.

        Most counts in a ranking are equal, so the read is partitioned by string length to limit skew.
        """
        url = self._options["url"]
        options = {"fetchsize": "10000", **self._options}
        table_df = self._spark.read.jdbc(url, table, properties=options)
        text_col = next(
            (name for name, data_type in table_df.dtypes if data_type == "string"), None
        )
        if text_col is None:
            return table_df
        quoted = (
            getattr(self._spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(url)
            .quoteIdentifier(text_col)
        )
        partition_expr = f"MOD(COALESCE(LENGTH({quoted}), 0), {self._connections})"
        predicates = [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self._connections)
        ]
        return self._spark.read.jdbc(
            url, table, predicates=predicates, properties=options
        )

    def _save(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.save(
            format="jdbc",
            mode=mode,
            dbtable=table,
            **(self._write_options | self._options),
        )


def _validate_save_mode(mode: str) -> str:
    if mode not in ("overwrite", "append"):
        raise ValueError(f"the save mode must be overwrite or append, not {mode!r}")
    return mode
