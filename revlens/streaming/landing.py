"""Continuous ingest of archive lines into the typed dataset tables.

Lines arrive as a stream in any order and batching; a line is identified by
(archive, member, line_no) and delivered copies are dropped by a stateful
``dropDuplicates`` on that identity. Each micro-batch is parsed with the same
rules as the batch ingest and committed exactly once (see
``revlens.streaming.common``): typed rows per dataset, bad lines in a
quarantine table and the batch's line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens.sources.ingest import all_datasets_counts
from revlens.sources.jsonl import classify_lines, ingest_counts
from revlens.sources.schemas import DECLARED
from revlens.streaming.common import finish, finished_attempt, new_attempt, read_committed

COUNTS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("loaded", T.LongType()),
    T.StructField("quarantined", T.LongType()), T.StructField("blank", T.LongType()),
])


def apply_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: int) -> None:
    if finished_attempt(base, batch_id) is not None:
        return
    attempt = new_attempt(base, batch_id)
    classify_lines(batch).write.partitionBy("dataset").parquet(f"{attempt}/lines")
    staged = spark.read.parquet(f"{attempt}/lines")
    for name, schema in DECLARED.items():
        (
            staged.where((F.col("dataset") == name) & (F.col("status") == "loaded"))
            .select(*[F.col(f"record_{name}.{f.name}").alias(f.name) for f in schema.fields])
            .write.parquet(f"{attempt}/tables/{name}")
        )
    staged.where(F.col("status") == "quarantined").select(
        "archive", "member", "line_no", "dataset", "reason", "line"
    ).write.parquet(f"{attempt}/quarantine")
    ingest_counts(staged).write.parquet(f"{attempt}/counts")
    finish(attempt)


def start(lines: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = lines.sparkSession
    unique = lines.dropDuplicates(["archive", "member", "line_no"])

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, base, batch, batch_id)

    writer = unique.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A typed dataset table across all committed batches."""
    return read_committed(spark, base, f"tables/{name}", DECLARED[name])


def counts(spark: SparkSession, base: str) -> DataFrame:
    """dataset, loaded, quarantined, blank over all committed batches."""
    summed = read_committed(spark, base, "counts", COUNTS_SCHEMA).groupBy("dataset").agg(
        *[F.sum(c).alias(c) for c in ("loaded", "quarantined", "blank")]
    )
    return all_datasets_counts(spark, summed)
