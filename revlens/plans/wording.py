"""What guests praise and complain about, per business category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import city_key
from revlens.plans.analytics import business_categories


def praise_and_complaints(business: DataFrame, review: DataFrame, n: int = 10) -> DataFrame:
    """category, kind, rank, word, good_share, bad_share: per category the ``n``
    words whose share of good reviews (4 or 5 stars) exceeds their share of bad
    ones (1 or 2 stars) most, as 'praise', and the other way round as 'complaint'.

    A word counts once per review, whatever its letter case. Reviews without a
    text or business don't count, and categories that lack good or bad reviews
    give no row. Reviews are counted per business and word before they meet the
    categories, so texts never move.
    """
    judged = review.where("text is not null and business_id is not null and stars in (1, 2, 4, 5)")
    good, bad = F.count_if(F.col("stars") >= 4), F.count_if(F.col("stars") <= 2)
    categories = business_categories(business)
    # Unicode form and letter case as in other text keys; white space parts words anyway.
    words = F.array_distinct(F.regexp_extract_all(city_key("text"), F.lit(r"([\p{L}\p{M}]+)")))
    per_word = judged.select("business_id", "stars", F.explode(words).alias("word")).groupBy("business_id", "word").agg(
        good.alias("good"), bad.alias("bad")).join(categories, "business_id").groupBy("category", "word").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    totals = judged.groupBy("business_id").agg(good.alias("good"), bad.alias("bad")).join(categories, "business_id").groupBy("category").agg(
        F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")).where("all_good > 0 and all_bad > 0")

    # Shares of one category compare as whole numbers over a common denominator.
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("good", "bad", "all_good", "all_bad")}
    lead = exact["good"] * exact["all_bad"] - exact["bad"] * exact["all_good"]
    led = per_word.join(totals, "category").withColumn("lead", lead).where("lead <> 0").withColumns({
        "kind": F.when(F.col("lead") > 0, "praise").otherwise("complaint"), "lead": F.abs("lead")})
    order = Window.partitionBy("category", "kind").orderBy(F.desc("lead"), "word")
    return led.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "category", "kind", "rank", "word", (F.col("good") / F.col("all_good")).alias("good_share"), (F.col("bad") / F.col("all_bad")).alias("bad_share"))


# ------------------------------------------------------- reference SQL
PRAISE_AND_COMPLAINTS_SQL = r"""
WITH cats AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g') AS category FROM business)
  WHERE category <> '' AND business_id IS NOT NULL
), r AS (
  SELECT review_id, category, stars >= 4 AS good, text FROM review_texts JOIN cats USING (business_id)
  WHERE text IS NOT NULL AND stars IN (1, 2, 4, 5)
), totals AS (
  SELECT category, count(*) FILTER (good) AS g, count(*) FILTER (NOT good) AS b FROM r GROUP BY 1
), words AS (
  SELECT DISTINCT review_id, category, good, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{M}]+')) AS word FROM r
), counts AS (
  SELECT category, word, count(*) FILTER (good) AS wg, count(*) FILTER (NOT good) AS wb FROM words GROUP BY 1, 2
), leads AS (
  SELECT *, wg * b - wb * g AS lead FROM counts JOIN totals USING (category) WHERE g > 0 AND b > 0
), ranked AS (
  SELECT category, CASE WHEN lead > 0 THEN 'praise' ELSE 'complaint' END AS kind,
         CAST(row_number() OVER (PARTITION BY category, lead > 0 ORDER BY abs(lead) DESC, word) AS INT) AS rank,
         word, wg / g AS good_share, wb / b AS bad_share
  FROM leads WHERE lead <> 0
)
SELECT * FROM ranked WHERE rank <= 10
"""
