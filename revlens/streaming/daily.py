"""Streaming count of reviews per business and day of writing, accepting
rows up to 48 hours late.

Event time is the review's ``date`` when it is a valid
'YYYY-MM-DD HH:MM:SS' (UTC). A row counts only when it arrived
(``ingested_at``) at most 48 hours after its event time; rows without a
valid date or business are dropped. Each batch adds its counted reviews, at
their earliest arrival, to those of the windows (business_id, day) still open,
and keeps them in the checkpoint folder. A window is emitted once, when the
latest ``ingested_at`` less the allowed disorder passes the end of the day plus
48 hours, since no row that could still count can arrive after that. A batch
already committed is skipped when it runs again, so restarts never emit twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.dates import timestamp_of_text
from revlens.streaming.common import finish, finished_attempt, new_attempt, newest_attempts, read_committed

LATE_HOURS = 48
# How far files may arrive out of the order of their ``ingested_at``. Rows are
# never dropped within it; windows stay in the state that much longer.
ARRIVAL_DISORDER = "31 days"
OUTPUT = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("day", T.StringType()),
    T.StructField("reviews", T.LongType()), T.StructField("stars_sum", T.LongType()),
])
ARRIVALS = ("business_id string, day string, review_id string, first struct<arrived: long, order: long, stars: long>, "
            "closes_ms long, last long")
WINDOW = ["business_id", "day"]


def counted_rows(reviews: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Rows that count: valid event time, known business, not too late;
    with ``day``, ``arrived`` (epoch microseconds) and ``closes_ms``."""
    event = timestamp_of_text("date")
    day_start = F.try_to_timestamp(F.concat(F.substring("date", 1, 10), F.lit(" 00:00:00Z")),
                                   F.lit("yyyy-MM-dd HH:mm:ssX"))
    return (
        reviews.select("review_id", "business_id", "stars", "ingested_at", "date", event.alias("event_time"))
        .where(F.col("event_time").isNotNull() & F.col("business_id").isNotNull())
        .where(F.col("ingested_at") <= F.col("event_time") + F.expr(f"INTERVAL {late_hours} HOURS"))
        .select(
            "review_id", "business_id", "stars", "ingested_at",
            F.substring("date", 1, 10).alias("day"),
            F.unix_micros("ingested_at").alias("arrived"),
            ((F.unix_seconds(day_start) + 86400 + late_hours * 3600) * 1000).alias("closes_ms"),
        )
    )


def _first() -> Column:
    """The earliest arrival, of tied ones the one with the highest stars."""
    return F.struct("arrived", F.coalesce(-F.col("stars"), F.lit(1)).alias("order"), "stars")


def _summed(firsts: DataFrame) -> DataFrame:
    return firsts.groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("reviews"), F.sum("first.stars").alias("stars_sum"))


def daily_counts(reviews: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """The same counts over a batch of rows."""
    rows = counted_rows(reviews, late_hours)
    return _summed(rows.groupBy(*WINDOW, "review_id").agg(F.min(_first()).alias("first")))


def _open_arrivals(spark: SparkSession, checkpoint: str, before: int | None = None) -> tuple[DataFrame | None, int | None]:
    """The counted reviews of the windows still open after the last batch (or
    the one ahead of ``before``), and the time up to which windows are closed."""
    for batch_id, attempt in newest_attempts(f"{checkpoint}/windows"):
        if before is None or batch_id < before:
            kept = spark.read.schema(ARRIVALS).parquet(f"{attempt}/arrivals")
            closed = spark.read.schema("closed_ms long").parquet(f"{attempt}/clock").first()[0]
            return kept if closed is None else kept.where(F.col("closes_ms") > closed), closed
    return None, None


def apply_batch(spark: SparkSession, output: str, checkpoint: str, reviews: DataFrame, batch_id: int,
                disorder: str = ARRIVAL_DISORDER) -> None:
    """Add one batch of reviews to the open windows and emit those that close."""
    if finished_attempt(output, batch_id) is not None:
        return
    kept, closed = _open_arrivals(spark, checkpoint, batch_id)
    rows = counted_rows(reviews).select(*WINDOW, "review_id", _first().alias("first"), "closes_ms", F.col("arrived").alias("last"))
    if closed is not None:
        rows = rows.where(F.col("closes_ms") > closed)
    if kept is not None:
        rows = rows.unionByName(kept)
    state = new_attempt(f"{checkpoint}/windows", batch_id)
    rows.groupBy(*WINDOW, "review_id").agg(
        F.min("first").alias("first"), F.max("closes_ms").alias("closes_ms"), F.max("last").alias("last")).write.parquet(f"{state}/arrivals")
    arrivals = spark.read.schema(ARRIVALS).parquet(f"{state}/arrivals")
    passed = F.unix_millis(F.timestamp_micros(F.max("last")) - F.expr(f"INTERVAL {disorder}"))
    arrivals.agg(F.greatest(passed, F.lit(closed).cast("long")).alias("closed_ms")).write.parquet(f"{state}/clock")
    finish(state)

    closed = spark.read.schema("closed_ms long").parquet(f"{state}/clock").first()[0]
    attempt = new_attempt(output, batch_id)
    _summed(arrivals.where(F.col("closes_ms") <= F.lit(closed).cast("long"))).write.parquet(f"{attempt}/counts")
    finish(attempt)


def start(reviews: DataFrame, output: str, checkpoint: str, available_now: bool = True,
          disorder: str = ARRIVAL_DISORDER) -> StreamingQuery:
    spark = reviews.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, output, checkpoint, batch, batch_id, disorder)

    writer = reviews.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows not yet closed, as they stand after the last batch."""
    kept, _ = _open_arrivals(spark, checkpoint)
    return spark.createDataFrame([], OUTPUT) if kept is None else _summed(kept)


def final_counts(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """The table once the input is drained: windows the stream emitted plus
    the windows still open in its state."""
    return read_committed(spark, output, "counts", OUTPUT).unionByName(open_windows(spark, checkpoint))
