"""Businesses that members are likely to enjoy, learned from everyone's ratings.

A rating is taken as the general mean, plus what members and businesses add to
it on the whole, plus how well the two match; matches come from a matrix
factorisation (alternating least squares) of what the means leave open. Members
and businesses are then scored block by block: a task multiplies two small
matrices and keeps each member's best, so that neither side is ever gathered in
one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.tables import stored

MEMBERS, BUSINESSES = 1024, 4096  # Rows of a block.
# Means lean towards the general one as if a member or business had this many ratings of it.
PRIOR_RATINGS = 5.0


def _numbered(ids: DataFrame, key: str, number: str) -> DataFrame:
    """``key`` and a dense ``number`` from 0 for every distinct id. Only the
    number of ids in each partition is summed in one place."""
    dealt = stored(ids.select(key).distinct().withColumn("_at", F.monotonically_increasing_id()), f"numbered-{key}")
    part = F.shiftright("_at", 33)
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_base"))
    place = F.col("_at").bitwiseAND((1 << 33) - 1) + F.col("_base")
    return dealt.withColumn("_part", part).join(bases, "_part").select(key, place.cast("int").alias(number))


def _lean(ratings: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """How far the values of one key lie from 0, drawn towards 0 where few."""
    return ratings.groupBy(key).agg((F.sum(value) / (F.count(F.lit(1)) + PRIOR_RATINGS)).alias(name))


def _blocks(rows: DataFrame, number: str, size: int, lean: str, block: str) -> DataFrame:
    """One row per block of ``size`` numbers: their positions, leanings and factors."""
    return rows.groupBy(F.floor(F.col(number) / size).cast("int").alias(block)).agg(
        F.collect_list(F.struct((F.col(number) % size).alias("at"), F.col(lean).alias("lean"), "features")).alias(f"{block}_rows"))


def _matrix(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.array([r["at"] for r in rows])
    return at, np.array([r["lean"] for r in rows]), np.array([r["features"] for r in rows], np.float64)


def recommend(ratings: DataFrame, k: int = 10, rank: int = 8, penalty: float = 0.2, rounds: int = 10) -> DataFrame:
    """user_id, rank, business_id, predicted_stars: for every member the ``k``
    businesses with the highest predicted rating among those rated by anyone
    but not by the member; all of them where there are fewer.

    ``ratings`` holds user_id, business_id and stars; rows lacking one of them
    don't count, and several ratings of one business are averaged.
    """
    known = stored(ratings.where("user_id is not null and business_id is not null and stars is not null").groupBy(
        "user_id", "business_id").agg(F.avg("stars").alias("stars")), "ratings")
    mean = known.agg(F.avg("stars")).first()[0]
    if mean is None:
        return ratings.sparkSession.createDataFrame([], "user_id string, rank int, business_id string, predicted_stars double")
    centred = known.withColumn("rest", F.col("stars") - mean)
    businesses = _lean(centred, "business_id", "rest", "business_lean").join(_numbered(known, "business_id", "business"), "business_id")
    centred = centred.join(businesses, "business_id").withColumn("rest", F.col("rest") - F.col("business_lean"))
    members = _lean(centred, "user_id", "rest", "member_lean").join(_numbered(known, "user_id", "member"), "user_id")
    centred = stored(centred.join(members, "user_id").select(
        "member", "business", (F.col("rest") - F.col("member_lean")).cast("float").alias("rest")), "ratings-left")
    members, businesses = stored(members, "members"), stored(businesses, "businesses")

    model = ALS(userCol="member", itemCol="business", ratingCol="rest", rank=rank, regParam=penalty, maxIter=rounds, seed=11).fit(centred)
    left = _blocks(members.join(model.userFactors.withColumnRenamed("id", "member"), "member"), "member", MEMBERS, "member_lean", "m")
    right = _blocks(businesses.join(model.itemFactors.withColumnRenamed("id", "business"), "business"), "business", BUSINESSES, "business_lean", "b")
    # Every block of members meets every block of businesses, with the ratings between them.
    numbers = left.select(F.max("m")).first()[0]
    seen = centred.groupBy(F.floor(F.col("member") / MEMBERS).cast("int").alias("m"), F.floor(F.col("business") / BUSINESSES).cast("int").alias("b")).agg(
        F.collect_list((F.col("member") % MEMBERS) * BUSINESSES + F.col("business") % BUSINESSES).alias("seen"))
    met = right.withColumn("m", F.explode(F.sequence(F.lit(0), F.lit(numbers)))).join(left, "m").join(seen, ["m", "b"], "left")

    def best(block: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        member, member_lean, member_factors = _matrix(row["m_rows"])
        business, business_lean, business_factors = _matrix(row["b_rows"])
        scores = np.full((MEMBERS, BUSINESSES), -np.inf)
        scores[np.ix_(member, business)] = mean + member_lean[:, None] + business_lean + member_factors @ business_factors.T
        if row["seen"] is not None:
            scores.ravel()[np.asarray(row["seen"], np.int64)] = -np.inf
        top = np.argpartition(-scores, k, axis=1)[:, :k][member]
        value = scores[member[:, None], top]
        keep = np.isfinite(value)
        return pd.DataFrame({"member": (row["m"] * MEMBERS + np.repeat(member, k).reshape(-1, k))[keep],
                             "business": (row["b"] * BUSINESSES + top)[keep], "predicted_stars": value[keep]})

    scored = met.groupBy("m", "b").applyInPandas(best, "member int, business int, predicted_stars double")
    order = Window.partitionBy("member").orderBy(F.desc("predicted_stars"), "business")
    chosen = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return chosen.join(members.select("member", "user_id"), "member").join(businesses.select("business", "business_id"), "business").select(
        "user_id", "rank", "business_id", F.greatest(F.lit(1.0), F.least(F.lit(5.0), "predicted_stars")).alias("predicted_stars"))
