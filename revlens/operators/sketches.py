"""Approximate answers in one pass with bounded memory per task.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). A sketch
  is built per business and the sketches are unioned per city, so the big
  review table is reduced by its own key before it meets the business table.
  With lg_k = 14 the relative standard error is about 0.8%; small sets stay
  in the sketch's exact list mode.
* Heavy hitters use the frequent-items sketch behind ``approx_top_k``: one
  scan gives the total row count and the items whose estimated share clears
  the threshold. The sketch's error is at most 3.5 / tracked items of the
  row count (about 0.02% for 16384 tracked items).
* Quantiles use KLL sketches (``kll_sketch_agg_bigint``), built per
  business and merged per state; with k = 2000 the rank error is about
  0.2% and groups smaller than k are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.dedupe import current_values, pick_version

HLL_LG_K = 14
TOP_K_TRACKED = 16384
KLL_K = 2000


def approx_distinct_reviewers_by_city(business: DataFrame, review: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """city, reviewers: estimated distinct non-NULL review authors per city."""
    per_business = (
        review.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )
    cities = business.select("business_id", "city").distinct()
    return (
        cities.join(per_business, "business_id")
        .groupBy("city")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("city", F.hll_sketch_estimate("sketch").cast("long").alias("reviewers"))
    )


def approx_heavy_hitters(df: DataFrame, column: str, share: float = 0.01, slack: float = 0.05,
                         tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows (NULL never
    reported), with estimated row counts, from one scan of ``df``.

    An item is reported when its estimate reaches ``share * (1 - slack)``; the
    sketch's error is far below ``share * slack``, so every true heavy hitter
    is kept and nothing under ``share * (1 - 2 * slack)`` is.
    """
    k = int(2 / share) + 1
    counted = df.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("_top"),
    )
    return (
        counted.select("_total", F.explode("_top").alias("_e"))
        .where(F.col("_e.item").isNotNull() & (F.col("_e.count") >= F.col("_total") * share * (1 - slack)))
        .select(F.col("_e.item").alias(column), F.col("_e.count").cast("long").alias("reviews"))
    )


def approx_useful_quantiles(business: DataFrame, review: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per state: n and the approximate median, 90th and 99th percentiles of
    the usefulness of current review versions.

    A KLL sketch of usefulness is built per business, so only one sketch per
    business meets the business table; sketches are merged per state. With
    k = 2000 the rank error stays near 0.2% of n, and a group smaller than k
    is kept whole, so its quantiles are exact.
    """
    states = pick_version(business.select("business_id", "review_count", "state"), "business_id", ["review_count"])
    values = current_values(review, "business_id", "useful").where(F.col("useful").isNotNull() & F.col("business_id").isNotNull())
    per_business = values.groupBy("business_id").agg(
        F.kll_sketch_agg_bigint("useful", F.lit(k)).alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    merged = (
        per_business.join(states.select("business_id", "state"), "business_id")
        .groupBy("state")
        .agg(F.kll_merge_agg_bigint("sketch", F.lit(k)).alias("sketch"), F.sum("n").alias("n"))
    )
    return merged.select(
        "state", F.col("n").cast("long").alias("n"),
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("long").alias(name)
          for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))],
    )
