"""Builders for small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row_key document term words size count serial position length item node root spans edits key host tokens kept
    origin block url scores a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's 'twas we'll I'M  two  spaces \n\n  indented\n \nlines \n",
    "ΟΔΟΣ Σ İstanbul ǅ ß e\u0301 \u0301 Ａ ﬁ Привет мир 日本語の文 😀😀 \ufeffbom",
    "no\u00a0break \u00a0 \u2003wide \u3000 \u0085next \x1c\x00 line\u2028sep",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|>. end.!?;:, 12345 3.14",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_words(
    seed: int, count: int, syllables: str = "ba ce di fo gu ha ke li mo nu pa re si to"
) -> list[str]:
    """Generate pseudo-random words determined by ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def read_table_rows(data_dir: Path | str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
