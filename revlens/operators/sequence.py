"""The next row of the same key in an order, without a per-key window.

A window partitioned by key puts every row of a key in one task, so one hot
key with a third of all rows becomes one straggler. Here the rows are range
partitioned on (key, order) instead -- Spark's sampling splits a hot key
over many partitions -- and the next row is found inside each partition.
Only the last row of a key in a partition needs the first row of the
following non-empty partition, taken from a table with one row per
partition (bounded by the partition count, so it is broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import work_dir


def with_next(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
              partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: ``value`` of the next row of the same ``key`` in
    ``order`` (NULL for a key's last row). ``order`` must be a total order
    within a key."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_dir(spark)
    # Range boundaries come from a sample; the checkpoint fixes one choice of
    # them for both uses below.
    ordered = df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part", key).orderBy(*order)
    staged = ordered.withColumn(out, F.lead(value).over(local)).withColumn(
        "_last", F.lead(F.lit(1)).over(local).isNull()
    )
    fields = list(dict.fromkeys([key, *order, value]))
    firsts = staged.groupBy("_part").agg(F.min(F.struct(*fields)).alias("_head"))
    # One row per non-empty partition: the head of the partition after it.
    following = firsts.select(
        "_part", F.lead("_head").over(Window.orderBy("_part")).alias("_next_head")
    )
    joined = staged.join(F.broadcast(following), "_part", "left")
    carry = F.when(
        F.col("_last") & (F.col("_next_head")[key] == F.col(key)), F.col("_next_head")[value]
    )
    return joined.select(
        *[c for c in df.columns], F.coalesce(F.col(out), carry).alias(out)
    )


def with_last(df: DataFrame, key: str, order: Sequence[str], value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: the last non-null ``value`` of the same ``key`` at
    or before each row in ``order`` (an as-of join, when records and the rows
    that look them up are stacked). Rows are spread as in ``with_next``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_dir(spark)
    ordered = df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = ordered.withColumn(out, F.last(value, ignorenulls=True).over(local))
    # Only a partition's first key can have begun in an earlier partition, whose
    # last key it then is: one row per partition on either side.
    heads = ordered.groupBy("_part").agg(F.min(key).alias("_key"))
    final = F.max_by(F.struct(F.col(key).alias("_key"), F.col(out).alias("_value")), F.struct(F.col(key), *order))
    tails = staged.groupBy("_part").agg(final.alias("_tail")).select(F.col("_part").alias("_before"), "_tail._key", "_tail._value")
    carried = heads.join(tails.where("_value is not null"), "_key").where("_before < _part").groupBy("_part", F.col("_key").alias(key)).agg(
        F.max_by("_value", "_before").alias("_carry"))
    return staged.join(F.broadcast(carried), ["_part", key], "left").select(*df.columns, F.coalesce(out, "_carry").alias(out))
