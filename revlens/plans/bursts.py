"""Bursts of reviews: many for one business in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import timestamp_of_text
from revlens.operators.dedupe import current_values
from revlens.plans.quality import CURRENT_REVIEWS_SQL


def review_bursts(review: DataFrame, gap_hours: int = 24, least: int = 3) -> DataFrame:
    """business_id, started_at, ended_at, reviews, avg_stars and
    other_avg_stars of every burst: a run of at least ``least`` current reviews
    of one business, each written less than ``gap_hours`` after the one before.

    Reviews within half a gap always share a run. They are counted together
    first, so that the runs of even the most popular business are found on a
    few rows for each day of its history.
    """
    gap = gap_hours * 3600
    at = F.unix_seconds(timestamp_of_text("date"))
    written = current_values(review, "business_id", "date", "stars").where(F.col("business_id").isNotNull() & at.isNotNull()).select(
        "business_id", at.alias("at"), "stars")
    spans = written.groupBy("business_id", F.floor(F.col("at") / (gap // 2)).alias("span")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("stars").alias("stars"), F.count("stars").alias("rated"))
    order = Window.partitionBy("business_id").orderBy("span")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap, F.lit(True)).cast("int")
    runs = spans.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order)).groupBy("business_id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("n", "stars", "rated")))
    everything = Window.partitionBy("business_id")
    others = {c: F.coalesce(F.sum(c).over(everything), F.lit(0)) - F.coalesce(F.col(c), F.lit(0)) for c in ("stars", "rated")}
    return runs.withColumns({f"other_{c}": v for c, v in others.items()}).where(F.col("n") >= least).select(
        "business_id", F.timestamp_seconds("first").alias("started_at"), F.timestamp_seconds("last").alias("ended_at"),
        F.col("n").alias("reviews"), F.try_divide("stars", "rated").alias("avg_stars"),
        F.try_divide("other_stars", "other_rated").alias("other_avg_stars"))


# ------------------------------------------------------- reference SQL
REVIEW_BURSTS_SQL = f"""
WITH r AS (
  SELECT business_id, stars, try_strptime(date, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS written FROM ({CURRENT_REVIEWS_SQL})
  WHERE business_id IS NOT NULL AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), marked AS (
  SELECT *, coalesce(written - lag(written) OVER (PARTITION BY business_id ORDER BY written) >= INTERVAL 24 HOURS, true) AS starts FROM r
), runs AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY business_id ORDER BY written RANGE UNBOUNDED PRECEDING) AS run FROM marked
), found AS (
  SELECT business_id, run, min(written) AS started_at, max(written) AS ended_at, count(*) AS reviews, avg(stars) AS avg_stars
  FROM runs GROUP BY business_id, run HAVING count(*) >= 3
)
SELECT business_id, started_at, ended_at, reviews, avg_stars,
  (SELECT avg(stars) FROM runs o WHERE o.business_id = f.business_id AND o.run <> f.run) AS other_avg_stars
FROM found f
"""
