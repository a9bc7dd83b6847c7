"""Ranking and running aggregates that avoid sorting all rows in a single task.

Rows are range-partitioned into consecutive blocks. Each block is processed independently, and one
summary row per block propagates its result to subsequent blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.storage.scratch import materialize

Order = Sequence[Column | str]


def with_range_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition rows into similarly sized blocks and add a ``block`` ID that follows the sort order."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Order,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows with the same keys, or 0 if there are none.

    Requires a ``block`` column that is non-decreasing in the sort order.
    """

    def add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _with_preceding_aggregate(df, output_col, F.sum, add, value, order_by, keys)


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Order,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of ``value`` over all preceding rows with the same keys, or null if there are none.

    Requires a ``block`` column that is non-decreasing in the sort order.
    """
    return _with_preceding_aggregate(
        df, output_col, F.max, F.greatest, value, order_by, keys
    )


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    order_by: Order,
    keys: Sequence[str],
) -> DataFrame:
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks_agg = aggregate(F.col("_summary")).over(
        preceding_rows.partitionBy(*keys).orderBy("block")
    )
    within_block_agg = aggregate(value).over(
        preceding_rows.partitionBy(*keys, "block").orderBy(*order_by)
    )
    block_prefixes = (
        df.groupBy(*keys, "block")
        .agg(aggregate(value).alias("_summary"))
        .select(*keys, "block", preceding_blocks_agg.alias("_carried"))
    )
    return (
        df.withColumn(output_col, within_block_agg)
        .join(block_prefixes, [*keys, "block"], "left")
        .withColumn(output_col, combine(F.col("_carried"), F.col(output_col)))
        .drop("_carried")
    )


def rank_all(df: DataFrame, order_by: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_no``, a 1-based row number (no ties or gaps) within each group, for inputs of any size.

    After one sort, rows in each block have consecutive IDs, so adding a per-block offset gives the rank.
    """
    position_columns = {
        "block": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(position_columns))
    last_rank = F.sum("size").over(Window.partitionBy(*keys).orderBy("block"))
    offsets = (
        sorted_df.groupBy(*keys, "block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(*keys, "block", (last_rank - F.col("last_serial")).alias("offset"))
    )
    rank_no = F.col("serial") + F.col("offset")
    return sorted_df.join(offsets, [*keys, "block"]).select(
        *df.columns, rank_no.alias("rank_no")
    )


def rank_top(
    df: DataFrame, order_by: Order, limit: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the top ``limit`` rows of each group and add their ``rank_no``.

    Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank_no") <= limit).withColumn(
        "rank_no", F.col("rank_no").cast("long")
    )
