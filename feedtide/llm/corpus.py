"""Helpers for reading corpus tables and joining results back to documents without needlessly shuffling text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedtide.operators.skew import lookup_join
from feedtide.sources.tables import repartition_single_file, table_path
from feedtide.storage.scratch import MaterializedFrame

MAX_LOOKUP_BYTES_SETTING = "spark.feedtide.maxLookupBytes"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_DEFAULT_MAX_LOOKUP_BYTES = 32 * 2**20
# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48
# Bloom filter sizing: keys per 64-bit word, and the maximum word count (80 MB when broadcast).
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 2**21


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    path = table_path(data_dir, table_name)
    return repartition_single_file(
        spark.read.schema(SCHEMAS[table_name]).parquet(path), path
    )


def sanitize_utf8(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(documents: DataFrame) -> Column:
    """Build a non-null key from the id and text hash, to distinguish documents with duplicate or null ids."""
    return F.concat_ws(":", documents["doc_id"], F.xxhash64(documents["text"]))


class LookupTable(MaterializedFrame):
    """A materialized lookup table that is broadcast only if its measured size is within the threshold."""

    def __init__(self, df: DataFrame):
        non_numeric_cols = (
            F.col(field.name)
            for field in df.schema
            if not isinstance(field.dataType, NumericType)
        )
        fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
        row_bytes = sum(
            (
                F.zeroifnull(F.octet_length(col.cast("string")))
                for col in non_numeric_cols
            ),
            fixed_bytes,
        )
        super().__init__(df, bytes=F.sum(row_bytes))
        max_bytes = int(
            df.sparkSession.conf.get(
                MAX_LOOKUP_BYTES_SETTING, str(_DEFAULT_MAX_LOOKUP_BYTES)
            )
        )
        self.is_small = (self.figures["bytes"] or 0) <= max_bytes
        self.side = F.broadcast(self.rows) if self.is_small else self.rows

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to this table. Above the broadcast threshold, both sides are shuffled and hot keys are split."""
        return (
            df.join(self.side, list(keys), how)
            if self.is_small
            else lookup_join(df, self.rows, keys, how)
        )

    def pick(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Like ``join``, for selective inner or semi joins. Most unmatched rows are filtered out before any shuffle."""
        return self.join(df if self.is_small else self._screened(df, keys), keys, how)

    def counts_in(self, df: DataFrame, key: str) -> DataFrame:
        """Return the row ``count`` for each of this table's keys that occurs in ``df``. Only counts are shuffled."""
        if self.is_small:
            return self.join(df, [key], "left_semi").groupBy(key).count()
        return (
            self._screened(df, [key])
            .groupBy(key)
            .count()
            .join(self.rows, key, "left_semi")
        )

    def _screened(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Apply a Bloom filter of this table's keys to ``df``, keeping all matches and some false positives."""
        key_hash = F.xxhash64(
            *(F.col(key).cast(self.rows.schema[key].dataType) for key in keys)
        )
        word_index = F.pmod(
            key_hash, min(self.count // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
        )
        # shiftleft uses only the lowest six bits of the shift amount.
        shifts = (
            F.shiftrightunsigned(key_hash, bit_offset).cast("int")
            for bit_offset in (46, 52, 58)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in ``exclusions``, preserving all columns."""
    keys = LookupTable(exclusions.select("row_key").distinct()).side
    return documents.join(keys, row_key(documents) == keys["row_key"], "left_anti")
