"""Ranked output: the first N rows of a total order, with their positions.

``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: every task keeps at
most N rows and only those reach the final merge, so a top-N never sorts the
whole input. Positions for a bounded N come from a window over those N rows.
For "all rows" the positions are computed without a single-partition window:
a range-partitioned sort is written once, each partition is counted, and the
running total of the (few) partition counts gives every row its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_limit(n: int | None) -> int | None:
    """N rows: None means all rows, 0 means none, negative is an error."""
    if n is None:
        return None
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"row limit must be an int or None, got {n!r}")
    if n < 0:
        raise ValueError(f"row limit must not be negative, got {n}")
    return n


def top_n(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (all rows for None)."""
    n = check_limit(n)
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def top_n_with_position(
    df: DataFrame,
    order: Sequence[Column],
    n: int | None,
    position: str = "position",
) -> DataFrame:
    """``top_n`` plus a 1-based ``position`` column (int) in that order."""
    n = check_limit(n)
    if n is None:
        return global_position(df, order, position)
    limited = df.orderBy(*order).limit(n)
    # At most n rows reach this window.
    w = Window.orderBy(*order)
    return limited.withColumn(position, F.row_number().over(w).cast("int"))


def global_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row of ``df`` in ``order`` without a one-task window."""
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # One row per partition: a bounded table, safe to broadcast.
    starts = (
        sorted_rows.groupBy("_part")
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_part", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    )
    numbered = sorted_rows.join(F.broadcast(starts), "_part").withColumn(
        position, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    )
    cols = [c for c in df.columns]
    return numbered.select(position, *cols).orderBy(position)
