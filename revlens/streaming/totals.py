"""Per-business review totals kept in a keyed table, upserted per batch.

Each review contributes only its current version: latest ``ingested_at``,
then highest ``useful``, then greatest ``text``, then the other columns in
table order, NULLs lowest -- the order of batch dedupe. Each batch
takes two steps:

1. a batch's newest version of each review is compared with the version known
   so far, from a keyed table of versions. Those that are newer are added to it,
   together with what they replace;
2. each of them adds a delta to the totals of the businesses it touches: minus
   the old contribution on the old business, plus the new one on the new
   business. Those keys are written as the batch's upserts.

Both keyed tables are logs of upserts (a key's value is its row from the latest
committed batch that touched it), compacted into a full snapshot every
``snapshot_every`` batches so that a read never scans more than one snapshot
and the batches after it. A batch's versions and totals are committed together,
and a batch already committed is skipped when it runs again, so restarts never
count twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens.operators.dedupe import pick_version
from revlens.sources import fs
from revlens.streaming.common import finish, finished_attempt, new_attempt, newest_attempts

SNAPSHOT_EVERY = 20
MEASURES = ("reviews", "stars_sum", "stars_n", "useful_sum", "useful_n")
TOTALS_SCHEMA = T.StructType([T.StructField("business_id", T.StringType())] + [
    T.StructField(m, T.LongType()) for m in (*MEASURES, "batch")
])
# Version order: the columns compared, in order, NULL lowest (as in batch dedupe).
ORDER = ("ingested_at", "useful", "text", "user_id", "business_id", "stars", "funny", "cool", "date")
VERSIONS_SCHEMA = ("review_id string, ingested_at timestamp, useful long, text string, user_id string, business_id string, stars long, "
                   "funny long, cool long, date string, old struct<business_id: string, stars: long, useful: long>, batch long")


def _read_keyed(spark: SparkSession, base: str, part: str, key: str, schema) -> DataFrame | None:
    """Latest row per ``key``: the newest snapshot plus later upserts; None
    before the first batch."""
    paths = []
    for _, attempt in newest_attempts(base):
        if fs.exists(f"{attempt}/{part}-snapshot"):
            paths.append(f"{attempt}/{part}-snapshot")
            break
        paths.append(f"{attempt}/{part}")
    return pick_version(spark.read.schema(schema).parquet(*paths), key, ["batch"]) if paths else None


def _contributions(versions: DataFrame, sign: int) -> DataFrame:
    """What ``versions`` add to (or take from) their businesses."""
    def total(c: str):
        return (F.coalesce(c, F.lit(0)) * sign).alias(f"{c}_sum"), (F.col(c).isNotNull().cast("long") * sign).alias(f"{c}_n")

    return versions.where("business_id is not null").select("business_id", F.lit(sign).cast("long").alias("reviews"), *total("stars"), *total("useful"))


def newer_versions(reviews: DataFrame, known: DataFrame | None) -> DataFrame:
    """The newest version of each review that is newer than the ``known`` one,
    with the contribution that it replaces as ``old``."""
    newest = pick_version(reviews.select("review_id", *ORDER), "review_id", ORDER)
    if known is None:
        return newest.withColumn("old", F.lit(None).cast("struct<business_id: string, stars: long, useful: long>"))
    version = F.struct(*ORDER)
    before = known.join(newest.select("review_id"), "review_id", "left_semi").select(
        "review_id", version.alias("before"), F.struct("business_id", "stars", "useful").alias("old"))
    return newest.join(before, "review_id", "left").where(F.col("before").isNull() | (version > F.col("before"))).drop("before")


def apply_batch(spark: SparkSession, base: str, reviews: DataFrame, batch_id: int,
                snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Bring the keyed tables under ``base`` up to date with one batch of reviews."""
    if finished_attempt(base, batch_id) is not None:
        return
    attempt = new_attempt(base, batch_id)
    number = F.lit(batch_id).cast("long").alias("batch")

    def upsert(part: str, key: str, schema, current: DataFrame | None, rows: DataFrame) -> DataFrame:
        rows.select("*", number).write.parquet(f"{attempt}/{part}")
        written = spark.read.schema(schema).parquet(f"{attempt}/{part}")
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            kept = [] if current is None else [current.join(written.select(key), key, "left_anti")]
            merged = reduce(DataFrame.unionByName, kept, written)
            merged.withColumn("batch", number).write.parquet(f"{attempt}/{part}-snapshot")
        return written

    known = _read_keyed(spark, base, "versions", "review_id", VERSIONS_SCHEMA)
    changed = upsert("versions", "review_id", VERSIONS_SCHEMA, known, newer_versions(reviews, known))
    deltas = _contributions(changed, 1).unionByName(_contributions(changed.where("old is not null").select("old.*"), -1))
    current = _read_keyed(spark, base, "totals", "business_id", TOTALS_SCHEMA)
    if current is not None:
        touched = current.join(deltas.select("business_id"), "business_id", "left_semi")
        deltas = deltas.unionByName(touched.drop("batch"))
    upsert("totals", "business_id", TOTALS_SCHEMA, current, deltas.groupBy("business_id").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    finish(attempt)


def totals_table(spark: SparkSession, base: str) -> DataFrame:
    """business_id, reviews, stars_sum, useful_sum as of the last committed batch."""
    latest = _read_keyed(spark, base, "totals", "business_id", TOTALS_SCHEMA)
    if latest is None:
        latest = spark.createDataFrame([], TOTALS_SCHEMA)
    return latest.where(F.col("reviews") > 0).select(
        "business_id", "reviews",
        F.when(F.col("stars_n") > 0, F.col("stars_sum")).alias("stars_sum"),
        F.when(F.col("useful_n") > 0, F.col("useful_sum")).alias("useful_sum"),
    )


def start(reviews: DataFrame, base: str, checkpoint: str, available_now: bool = True,
          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    spark = reviews.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, base, batch, batch_id, snapshot_every)

    writer = reviews.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
