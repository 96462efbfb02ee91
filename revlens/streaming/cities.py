"""The report of most-reviewed cities, kept up to date from the change feed.

Every batch keeps the latest record of each business it touches and writes, per
city, by how much that moved the report: the old record leaves its city, the
new one enters its own. The report is the sum of these moves, so a batch costs
what it touches. Both logs are compacted into a snapshot every so many batches,
and a batch that was committed before is skipped when it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.plans.changes import base_state, merge_state
from revlens.sources import fs
from revlens.streaming.common import finish, finished_attempt, new_attempt, newest_attempts

SNAPSHOT_EVERY = 20
STORED = -1  # the batch that holds the businesses as they were before any change
STATE = ("business_id string, name string, city string, state string, stars double, review_count long, is_open long, "
         "changed_at timestamp, change_id long, op string")
MOVES = "city string, businesses long, total long, counted long"


def _moves(state: DataFrame, sign: int) -> DataFrame:
    """What the surviving businesses of ``state`` add to their cities."""
    return state.where("op <> 'delete'").select(
        "city", F.lit(sign).cast("long").alias("businesses"), (F.coalesce("review_count", F.lit(0)) * sign).alias("total"),
        (F.col("review_count").isNotNull().cast("long") * sign).alias("counted"))


def _summed(moves: DataFrame) -> DataFrame:
    return moves.groupBy("city").agg(*[F.sum(c).alias(c) for c in ("businesses", "total", "counted")])


def _logged(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(records, moves) since the newest snapshot, which is included."""
    paths = []
    for _, attempt in newest_attempts(base):
        paths.append(attempt)
        if fs.exists(f"{attempt}/snapshot"):
            paths[-1] = f"{attempt}/snapshot"
            break
    return tuple(spark.read.schema(schema).parquet(*[f"{p}/{part}" for p in paths])
                 for part, schema in (("records", STATE), ("moves", MOVES)))


def _write(where: str, records: DataFrame, moves: DataFrame) -> None:
    records.write.parquet(f"{where}/records")
    moves.write.parquet(f"{where}/moves")


def begin(base: str, business: DataFrame) -> None:
    """Store the businesses as they are before the first change."""
    if finished_attempt(base, STORED) is None:
        attempt = new_attempt(base, STORED)
        state = base_state(business)
        _write(f"{attempt}/snapshot", state, _summed(_moves(state, 1)))
        finish(attempt)


def apply_batch(spark: SparkSession, base: str, changes: DataFrame, batch_id: int, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Add one batch of changes to the report under ``base``."""
    if finished_attempt(base, batch_id) is not None:
        return
    attempt = new_attempt(base, batch_id)
    records, moves = _logged(spark, base)
    latest = merge_state(records, changes.limit(0))
    touched = latest.join(changes.select("business_id").distinct(), "business_id", "left_semi").checkpoint()
    now = merge_state(touched, changes).checkpoint()
    _write(attempt, now, _summed(_moves(now, 1).unionByName(_moves(touched, -1))))
    if (batch_id + 1) % snapshot_every == 0:
        _write(f"{attempt}/snapshot", merge_state(records.unionByName(now), changes.limit(0)),
               _summed(moves.unionByName(spark.read.schema(MOVES).parquet(f"{attempt}/moves"))))
    finish(attempt)


def city_report(spark: SparkSession, base: str) -> DataFrame:
    """city, businesses and review_count as of the last committed batch."""
    return _summed(_logged(spark, base)[1]).where("businesses > 0").select(
        "city", "businesses", F.when(F.col("counted") > 0, F.col("total")).alias("review_count"))


def start(business: DataFrame, updates: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the report under ``base`` from ``updates``, a stream of changes."""
    spark = updates.sparkSession
    begin(base, business)
    writer = updates.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(spark, base, batch, batch_id)).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ------------------------------------------------------- reference SQL
def city_report_sql(merged_businesses: str) -> str:
    """The same report from a query that returns the merged businesses."""
    return (f"SELECT city, count(*) AS businesses, CAST(sum(review_count) AS BIGINT) AS review_count "
            f"FROM ({merged_businesses}) GROUP BY city")
