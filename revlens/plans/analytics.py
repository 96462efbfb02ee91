"""Analytics over reviews, tips, photos and the business and user profiles.

Facts are reduced to one row per (key, value) before they meet a dimension,
so skewed businesses or users cost partial-aggregate rows rather than hot
join partitions. Ranked-per-group outputs use a row_number window with a
rank filter, which Spark plans as a WindowGroupLimit: each task keeps only
its K best rows per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import is_timestamp_text, year_of_date
from revlens.functions.text import city_key
from revlens.operators.dedupe import current_values, pick_version
from revlens.operators.topn import top_n
from revlens.plans.quality import CURRENT_REVIEWS_SQL
from revlens.plans.reports import SIGNUP_YEAR_SQL


def _distinct_business_ids(business: DataFrame) -> DataFrame:
    return business.select("business_id").where(F.col("business_id").isNotNull()).distinct()


# ------------------------------------------------------------ reconciliation
def stored_vs_actual_review_count(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per business: stored counter (largest among its rows), actual distinct
    reviews present, and their difference."""
    stored = business.groupBy("business_id").agg(F.max("review_count").alias("stored"))
    actual = (
        review.where(F.col("business_id").isNotNull())
        .select("business_id", "review_id").distinct()
        .groupBy("business_id").agg(F.count(F.lit(1)).alias("actual"))
    )
    return (
        stored.join(actual, "business_id", "left")
        .select(
            "business_id",
            "stored",
            F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
            (F.coalesce("actual", F.lit(0)) - F.col("stored")).cast("long").alias("diff"),
        )
    )


def review_counts_by_city(business: DataFrame, review: DataFrame, n: int | None = 20) -> DataFrame:
    """Cities ranked by distinct reviews written for their businesses."""
    # Distinct first, so that redeliveries of a busy business never reach the join.
    pairs = review.where(F.col("business_id").isNotNull()).select("business_id", "review_id").distinct()
    cities = business.select("business_id", "city").distinct()
    # And again by city, as an edit can move a review to another business.
    counts = (
        pairs.join(cities, "business_id")
        .select("city", "review_id").distinct()
        .groupBy("city").agg(F.count(F.lit(1)).alias("reviews"))
    )
    return top_n(counts, (F.col("reviews").desc(), F.col("city").asc_nulls_last()), n)


def city_normalized_review_totals(business: DataFrame) -> DataFrame:
    """Stored counters per cleaned city name and state.

    Rows are first summed per (city as stored, state); the Unicode clean-up
    then runs once per distinct spelling, not once per business.
    """
    per_spelling = business.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("businesses"), F.sum("review_count").alias("review_count")
    )
    return (
        per_spelling.withColumn("city_key", city_key("city"))
        .groupBy("city_key", "state")
        .agg(F.sum("businesses").cast("long").alias("businesses"),
             F.sum("review_count").cast("long").alias("review_count"))
    )


def top_reviewers_per_city(business: DataFrame, review: DataFrame, k: int = 5) -> DataFrame:
    """Within each city the K users with the most distinct reviews there."""
    pairs = review.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()).select(
        "business_id", "user_id", "review_id"
    ).distinct()
    cities = business.select("business_id", "city").distinct()
    counts = (
        pairs.join(cities, "business_id")
        .select("city", "user_id", "review_id").distinct()
        .groupBy("city", "user_id").agg(F.count(F.lit(1)).alias("reviews"))
    )
    w = Window.partitionBy("city").orderBy(F.col("reviews").desc(), F.col("user_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", F.col("rank").cast("int"), "user_id", "reviews")
    )


# ------------------------------------------------------------ summaries
def business_scorecard(business: DataFrame, review: DataFrame, tip: DataFrame, photos: DataFrame) -> DataFrame:
    """One row per business: distinct reviews, mean stars of their current
    versions, tips, distinct photos and the latest valid review date."""
    valid_date = F.when(is_timestamp_text("date"), F.col("date"))
    # One pass over reviews gives both the distinct reviews and the last date.
    per_review = review.where(F.col("business_id").isNotNull()).groupBy("business_id", "review_id").agg(
        F.max(valid_date).alias("_date"))
    reviews = per_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.max("_date").alias("last_review_date"))
    # A review counts for every business that one of its versions names, with
    # the stars of its current version.
    stars = per_review.join(current_values(review, "stars"), "review_id").groupBy("business_id").agg(
        F.avg("stars").alias("avg_review_stars"))
    tips = tip.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))
    pics = photos.where(F.col("business_id").isNotNull()).select("business_id", "photo_id").distinct() \
        .groupBy("business_id").agg(F.count("photo_id").alias("photos"))
    out = _distinct_business_ids(business)
    for part in (reviews, stars, tips, pics):
        out = out.join(part, "business_id", "left")
    return out.select(
        "business_id",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        "avg_review_stars",
        F.coalesce("tips", F.lit(0)).cast("long").alias("tips"),
        F.coalesce("photos", F.lit(0)).cast("long").alias("photos"),
        "last_review_date",
    )


def user_activity_summary(users: DataFrame, review: DataFrame, tip: DataFrame) -> DataFrame:
    """One row per user: distinct reviews, tips, first and last valid review
    date texts."""
    valid_date = F.when(is_timestamp_text("date"), F.col("date"))
    per_review = review.where(F.col("user_id").isNotNull()).groupBy("user_id", "review_id").agg(
        F.min(valid_date).alias("_first"), F.max(valid_date).alias("_last"))
    reviews = per_review.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("_first").alias("first_review"), F.max("_last").alias("last_review"))
    tips = tip.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("tips"))
    out = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    for part in (reviews, tips):
        out = out.join(part, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.coalesce("tips", F.lit(0)).cast("long").alias("tips"),
        "first_review",
        "last_review",
    )


def monthly_review_volume(review: DataFrame) -> DataFrame:
    """Per calendar month of writing: reviews, mean stars, summed useful."""
    current = current_values(review, "date", "stars", "useful").where(is_timestamp_text("date"))
    return current.groupBy(F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.coalesce(F.sum("useful"), F.lit(0)).cast("long").alias("useful"),
    )


def category_rankings(business: DataFrame) -> DataFrame:
    """Categories with the number of businesses listing them and their mean
    stars (one row per business, the best-rated of its copies)."""
    one = pick_version(business.select("business_id", "stars", "categories"), "business_id", ["stars"])
    cats = one.select(
        "business_id", "stars",
        F.explode(F.split(F.col("categories"), ",")).alias("category"),
    ).select("business_id", "stars", F.regexp_replace("category", r"^\s+|\s+$", "").alias("category"))
    per_business = cats.where(F.col("category") != "").dropDuplicates(["business_id", "category"])
    return per_business.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"), F.avg("stars").alias("avg_stars")
    )


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs from every business row's
    comma-separated categories, each trimmed, empty parts dropped."""
    parts = business.select("business_id", F.explode(F.split(F.col("categories"), ",")).alias("category"))
    cleaned = parts.select("business_id", F.regexp_replace("category", r"^\s+|\s+$", "").alias("category"))
    return cleaned.where((F.col("category") != "") & F.col("business_id").isNotNull()).distinct()


def category_review_totals(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per category: businesses listing it, the current reviews of those
    businesses and their mean stars.

    Reviews are reduced to one row per business before they meet the
    (business, category) pairs, so the join carries counts, not reviews.
    """
    per_business = current_values(review, "business_id", "stars").where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum("stars").alias("_stars"),
        F.count("stars").alias("_rated"),
    )
    joined = business_categories(business).join(per_business, "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("_stars") / F.sum("_rated")).alias("avg_review_stars"),
    )


def photo_label_counts(business: DataFrame, photos: DataFrame) -> DataFrame:
    """Distinct photos per known business and label."""
    known = photos.join(_distinct_business_ids(business), "business_id", "left_semi")
    return known.groupBy("business_id", "label").agg(F.count_distinct("photo_id").alias("photos"))


def tips_by_signup_cohort(users: DataFrame, tip: DataFrame) -> DataFrame:
    """Per sign-up year: users, users with tips, and tips written."""
    first = pick_version(
        users.select("user_id", F.col("member_since").isNull().alias("_missing"), "member_since"),
        "user_id", ["_missing", "member_since"], latest=False,
    )
    cohorts = first.select("user_id", year_of_date("member_since").alias("cohort"))
    tips = tip.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("tips"))
    joined = cohorts.join(tips, "user_id", "left")
    return joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("tips") > 0, 1)).alias("tippers"),
        F.coalesce(F.sum("tips"), F.lit(0)).cast("long").alias("tips"),
    ).select(F.col("cohort").cast("int"), "users", "tippers", "tips")


def top_businesses_by_state(business: DataFrame, k: int = 10, min_reviews: int = 20) -> DataFrame:
    """Per state, the K best-rated open businesses with enough reviews."""
    eligible = business.where(
        (F.col("is_open") == 1) & F.col("stars").isNotNull() & (F.col("review_count") >= min_reviews)
    ).dropDuplicates()
    w = Window.partitionBy("state").orderBy(
        F.col("stars").desc(), F.col("review_count").desc(), F.col("business_id").asc(),
        F.col("name").asc_nulls_last(),
    )
    return (
        eligible.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state", F.col("rank").cast("int"), "business_id", "name", "stars", "review_count")
    )


def rolling_business_rating(review: DataFrame, days: int = 90) -> DataFrame:
    """Per business and review day: reviews and mean stars over the trailing
    ``days`` days, that day included.

    Reviews are first summed per business and day, so the window runs over
    at most one row per calendar day of a business, however hot it is.
    """
    current = current_values(review, "business_id", "stars", "date").where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull() & is_timestamp_text("date")
    )
    daily = current.groupBy("business_id", F.substring("date", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_stars")
    ).withColumn("_dayno", F.unix_date(F.to_date("day")))
    w = Window.partitionBy("business_id").orderBy("_dayno").rangeBetween(-(days - 1), 0)
    return daily.select(
        "business_id", "day",
        F.sum("_n").over(w).cast("long").alias("reviews_90d"),
        (F.sum("_stars").over(w) / F.sum("_n").over(w)).alias("avg_stars_90d"),
    )


# ------------------------------------------------------- reference SQL
# Plain SQL (DuckDB) over the stored tables stating what each job returns;
# the tests compare the DataFrame plans above with it.
_CURRENT = f"({CURRENT_REVIEWS_SQL})"

VALID_TIMESTAMP_SQL = ("(regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
             "AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")

STORED_VS_ACTUAL_REVIEW_COUNT_SQL = """
SELECT b.business_id, b.stored, coalesce(a.actual, 0) AS actual, coalesce(a.actual, 0) - b.stored AS diff
FROM (SELECT business_id, max(review_count) AS stored FROM business GROUP BY business_id) b
LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS actual FROM review GROUP BY business_id) a
  ON a.business_id = b.business_id
"""

REVIEW_COUNTS_BY_CITY_SQL = """
SELECT b.city, count(DISTINCT r.review_id) AS reviews
FROM review r JOIN business b ON r.business_id = b.business_id
GROUP BY b.city
ORDER BY reviews DESC, b.city ASC NULLS LAST
LIMIT 20
"""

CITY_NORMALIZED_REVIEW_TOTALS_SQL = r"""
SELECT nullif(lower(regexp_replace(trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g')), '\s+', ' ', 'g')), '') AS city_key,
       state, count(*) AS businesses, CAST(sum(review_count) AS BIGINT) AS review_count
FROM business
GROUP BY 1, 2
"""

TOP_REVIEWERS_PER_CITY_SQL = """
WITH c AS (
  SELECT b.city, r.user_id, count(DISTINCT r.review_id) AS reviews
  FROM review r JOIN business b ON r.business_id = b.business_id
  WHERE r.user_id IS NOT NULL
  GROUP BY b.city, r.user_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY reviews DESC, user_id ASC) AS rank FROM c
)
SELECT city, CAST(rank AS INT) AS rank, user_id, reviews FROM ranked WHERE rank <= 5
"""

BUSINESS_SCORECARD_SQL = f"""
SELECT b.business_id,
  (SELECT count(DISTINCT review_id) FROM review r WHERE r.business_id = b.business_id) AS reviews,
  (SELECT avg(c.stars) FROM {_CURRENT} c JOIN (SELECT DISTINCT business_id, review_id FROM review) v USING (review_id)
   WHERE v.business_id = b.business_id) AS avg_review_stars,
  (SELECT count(*) FROM tip t WHERE t.business_id = b.business_id) AS tips,
  (SELECT count(DISTINCT photo_id) FROM photos p WHERE p.business_id = b.business_id) AS photos,
  (SELECT max(date) FROM review r WHERE r.business_id = b.business_id AND {VALID_TIMESTAMP_SQL.format(v='r.date')})
    AS last_review_date
FROM (SELECT DISTINCT business_id FROM business) b
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT u.user_id,
  (SELECT count(DISTINCT review_id) FROM review r WHERE r.user_id = u.user_id) AS reviews,
  (SELECT count(*) FROM tip t WHERE t.user_id = u.user_id) AS tips,
  (SELECT min(date) FROM review r WHERE r.user_id = u.user_id AND {VALID_TIMESTAMP_SQL.format(v='r.date')}) AS first_review,
  (SELECT max(date) FROM review r WHERE r.user_id = u.user_id AND {VALID_TIMESTAMP_SQL.format(v='r.date')}) AS last_review
FROM (SELECT DISTINCT user_id FROM users) u
"""

MONTHLY_REVIEW_VOLUME_SQL = f"""
SELECT substr(date, 1, 7) AS month, count(*) AS reviews, avg(stars) AS avg_stars,
       CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful
FROM {_CURRENT} c
WHERE {VALID_TIMESTAMP_SQL.format(v='date')}
GROUP BY 1
"""

CATEGORY_RANKINGS_SQL = r"""
WITH one AS (
  SELECT * FROM (
    SELECT business_id, stars, categories,
           row_number() OVER (PARTITION BY business_id ORDER BY stars DESC NULLS LAST, categories DESC NULLS LAST) AS _rn
    FROM business) WHERE _rn = 1
), cats AS (
  SELECT DISTINCT business_id, stars,
         regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g') AS category
  FROM one
)
SELECT category, count(*) AS businesses, avg(stars) AS avg_stars
FROM cats WHERE category <> ''
GROUP BY category
"""

PHOTO_LABEL_COUNTS_SQL = """
SELECT p.business_id, p.label, count(DISTINCT p.photo_id) AS photos
FROM photos p
WHERE p.business_id IN (SELECT business_id FROM business)
GROUP BY p.business_id, p.label
"""

TOP_BUSINESSES_BY_STATE_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM business
  WHERE is_open = 1 AND stars IS NOT NULL AND review_count >= 20
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state
    ORDER BY stars DESC, review_count DESC, business_id ASC, name ASC NULLS LAST) AS rank
  FROM e
)
SELECT state, CAST(rank AS INT) AS rank, business_id, name, stars, review_count FROM ranked WHERE rank <= 10
"""

ROLLING_BUSINESS_RATING_SQL = f"""
WITH c AS (
  SELECT business_id, substr(date, 1, 10) AS day, stars
  FROM {_CURRENT} x
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND {VALID_TIMESTAMP_SQL.format(v='date')}
), days AS (SELECT DISTINCT business_id, day FROM c)
SELECT d.business_id, d.day, count(*) AS reviews_90d, avg(c.stars) AS avg_stars_90d
FROM days d JOIN c ON c.business_id = d.business_id
  AND CAST(c.day AS DATE) BETWEEN CAST(d.day AS DATE) - INTERVAL 89 DAY AND CAST(d.day AS DATE)
GROUP BY d.business_id, d.day
"""

TIPS_BY_SIGNUP_COHORT_SQL = """
WITH u AS ({signup}), first AS (
  SELECT user_id, signup_year AS cohort FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY member_since ASC NULLS LAST) AS _rn FROM u)
  WHERE _rn = 1
), tips AS (SELECT user_id, count(*) AS n FROM tip GROUP BY user_id)
SELECT CAST(f.cohort AS INT) AS cohort, count(*) AS users, count(t.n) AS tippers,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS tips
FROM first f LEFT JOIN tips t ON f.user_id = t.user_id
GROUP BY f.cohort
""".format(signup=SIGNUP_YEAR_SQL)

CATEGORY_REVIEW_TOTALS_SQL = f"""
WITH cats AS (
  SELECT DISTINCT business_id,
         regexp_replace(unnest(string_split(categories, ',')), '^\\s+|\\s+$', '', 'g') AS category
  FROM business
), c AS {_CURRENT}
SELECT k.category, count(DISTINCT k.business_id) AS businesses,
       count(c.review_id) AS reviews, avg(c.stars) AS avg_review_stars
FROM cats k LEFT JOIN c ON c.business_id = k.business_id
WHERE k.category <> '' AND k.business_id IS NOT NULL
GROUP BY k.category
"""
