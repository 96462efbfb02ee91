"""Reports over time: cities by month, elite members by year, and how long
reviewers keep writing.

Every report first counts reviews per (key, period), so that joins and windows
work on one row per period of a key, however many reviews it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import is_timestamp_text
from revlens.functions.text import city_key
from revlens.operators.dedupe import current_values
from revlens.plans.analytics import VALID_TIMESTAMP_SQL, business_categories
from revlens.plans.changes import base_state
from revlens.plans.quality import CURRENT_REVIEWS_SQL
from revlens.tables import stored


def _year(date: str = "date"):
    return F.substring(date, 1, 4).cast("int")


def city_monthly_trend(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per cleaned city name, state and month with reviews: current reviews,
    their mean stars, and the change of both from the calendar month before."""
    monthly = (
        current_values(review, "business_id", "date", "stars")
        .where(F.col("business_id").isNotNull() & is_timestamp_text("date"))
        .groupBy("business_id", F.substring("date", 1, 7).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"), F.count("stars").alias("rated"))
    )
    sums = [F.sum(c).alias(c) for c in ("n", "total", "rated")]
    # Spellings are cleaned once each, after their reviews are summed.
    spelled = monthly.join(base_state(business).select("business_id", "city", "state"), "business_id").groupBy(
        "city", "state", "month").agg(*sums)
    cities = spelled.withColumn("city_key", city_key("city")).groupBy("city_key", "state", "month").agg(*sums)
    by_month = cities.select(
        "city_key", "state", "month", F.col("n").alias("reviews"), (F.col("total") / F.col("rated")).alias("avg_stars"),
        (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")).alias("_at"),
    )
    month_before = Window.partitionBy("city_key", "state").orderBy("_at").rangeBetween(-1, -1)
    return by_month.select(
        "city_key", "state", "month", "reviews", "avg_stars",
        (F.col("reviews") - F.coalesce(F.sum("reviews").over(month_before), F.lit(0))).alias("reviews_change"),
        (F.col("avg_stars") - F.max("avg_stars").over(month_before)).alias("avg_stars_change"),
    )


# A task sorts its members' rows and keeps the groups that they fall into in
# memory. With so many rows a task, that stays at a few hundred megabytes.
ROWS_A_TASK = 200_000


def review_totals_by_level(business: DataFrame, review: DataFrame) -> DataFrame:
    """Current reviews, distinct reviewers and mean stars by place, category
    and year, with all subtotals: level, state, city_key, category, year,
    reviews, reviewers, avg_stars.

    ``level`` names the columns that a row is broken down by; the others are
    null. A review counts in each category of its business, and once where
    categories play no part. Reviews are counted per business, member and year
    before businesses meet their categories and places.
    """
    counted = (
        current_values(review, "business_id", "user_id", "date", "stars")
        .where(F.col("business_id").isNotNull() & is_timestamp_text("date"))
        .groupBy("business_id", "user_id", _year().alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"), F.count("stars").alias("rated"))
    )
    spelled = base_state(business).select("business_id", "city", "state")
    # Each spelling is cleaned once.
    clean = spelled.select("city").distinct().withColumn("city_key", city_key("city"))
    places = spelled.join(clean, spelled["city"].eqNullSafe(clean["city"])).select("business_id", "state", "city_key")
    placed = stored(counted.join(places, "business_id"), "reviews-by-member")
    in_category = placed.join(business_categories(business), "business_id", "left")

    def totals(rows: DataFrame, *more: str) -> DataFrame:
        columns = ["state", "city_key", *more, "year"]
        tasks = rows.count() // ROWS_A_TASK + 1
        # Per member first, so that one who writes very much is few rows when they meet in one task.
        members = rows.groupBy(*columns, "user_id").agg(*(F.sum(c).alias(c) for c in ("n", "total", "rated")))
        members = members.repartition(tasks, *more, "user_id")
        firsts, groups = [], []
        # Every level is a beginning of one of two sort orders.
        for order, levels in ((("state", "city_key", "year"), (0, 1, 2)), (("year", "state", "city_key"), (1, 2, 3))):
            before = f"before by {order[0]}"
            members = members.withColumn(before, F.lag(F.struct(*order)).over(Window.partitionBy("user_id", *more).orderBy(*order)))
            for kept in (order[:n] for n in levels):
                level = "+".join(c for c in columns if c in (*more, *kept)) or "total"
                # A member counts at the first of its rows in each group, so these counts add up.
                first = F.col(before).isNull()
                for c in kept:
                    first |= ~F.col(c).eqNullSafe(F.col(before)[c])
                firsts.append(F.count_if(F.col("user_id").isNotNull() & first).alias(f"new by {level}"))
                groups.append(F.struct(F.lit(level).alias("level"), *(F.when(F.lit(c in (*more, *kept)), F.col(c)).alias(c) for c in columns),
                                       F.col(f"new by {level}").alias("reviewers")))
        finest = members.groupBy(*columns).agg(*(F.sum(c).alias(c) for c in ("n", "total", "rated")), *firsts)
        found = finest.select(F.explode(F.array(*groups)).alias("group"), "n", "total", "rated").select("group.*", "n", "total", "rated")
        category = F.col("category") if more else F.lit(None).cast("string").alias("category")
        return found.groupBy("level", *columns).agg(
            F.sum("n").alias("reviews"), F.sum("reviewers").alias("reviewers"), F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_stars"),
        ).select("level", "state", "city_key", category, "year", "reviews", "reviewers", "avg_stars")

    return totals(placed).unionByName(totals(in_category, "category"))


def elite_member_activity(users: DataFrame, review: DataFrame, tip: DataFrame) -> DataFrame:
    """Per member and elite year: reviews and tips written in that year, the
    number of other years the member wrote in, and the mean per such year."""
    parts = users.where(F.col("user_id").isNotNull()).select("user_id", F.explode(F.split("elite", ",")).alias("part"))
    elite = (
        parts.select("user_id", F.regexp_replace("part", r"^\s+|\s+$", "").alias("part"))
        .where(F.col("part").rlike(r"^[0-9]{4}\z"))
        .select("user_id", F.col("part").cast("int").alias("year")).distinct()
    )

    def yearly(rows: DataFrame, kind: str) -> DataFrame:
        counts = rows.where(F.col("user_id").isNotNull() & is_timestamp_text("date")).groupBy(
            "user_id", _year().alias("year")).agg(F.count(F.lit(1)).alias("n"))
        return counts.select("user_id", "year", *[(F.col("n") if k == kind else F.lit(0)).cast("long").alias(k)
                                                  for k in ("reviews", "tips")])

    written = yearly(current_values(review, "user_id", "date"), "reviews").unionByName(yearly(tip, "tips")).groupBy(
        "user_id", "year").agg(F.sum("reviews").alias("reviews"), F.sum("tips").alias("tips"))
    overall = written.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_years"), F.sum("reviews").alias("_reviews"), F.sum("tips").alias("_tips"))
    wrote = F.col("reviews").isNotNull().cast("long")
    counted = elite.join(written, ["user_id", "year"], "left").join(overall, "user_id", "left").select(
        "user_id", "year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("reviews", "tips", "_reviews", "_tips")],
        (F.coalesce("_years", F.lit(0)) - wrote).cast("long").alias("other_years"),
    )
    return counted.select(
        "user_id", "year", "reviews", "tips", "other_years",
        *[F.when(F.col("other_years") > 0, (F.col(f"_{c}") - F.col(c)) / F.col("other_years")).alias(f"other_{c}_avg")
          for c in ("reviews", "tips")],
    )


def reviewer_retention(review: DataFrame) -> DataFrame:
    """Per year of a reviewer's first review and year of writing: how many of
    these reviewers wrote in that year, and their share of all who began then."""
    years = current_values(review, "user_id", "date").where(F.col("user_id").isNotNull() & is_timestamp_text("date")).select(
        "user_id", _year().alias("year")).distinct()
    counts = years.withColumn("cohort", F.min("year").over(Window.partitionBy("user_id"))).groupBy("cohort", "year").agg(
        F.count(F.lit(1)).alias("reviewers"))
    # Nobody of a cohort is missing in its first year, so that is its size.
    size = F.max("reviewers").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "year", "reviewers", (F.col("reviewers") / size).alias("share"))


# ------------------------------------------------------- reference SQL
_DATED = f"(SELECT * FROM ({CURRENT_REVIEWS_SQL}) WHERE {VALID_TIMESTAMP_SQL.format(v='date')})"

CITY_MONTHLY_TREND_SQL = rf"""
WITH base AS (
  SELECT business_id, state,
    nullif(lower(trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g'))), '') AS city_key
  FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC NULLS LAST, stars DESC NULLS LAST,
          is_open DESC NULLS LAST, name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) AS _rn FROM business)
  WHERE _rn = 1
), m AS (
  SELECT b.city_key, b.state, substr(r.date, 1, 7) AS month, count(*) AS reviews, avg(r.stars) AS avg_stars
  FROM {_DATED} r JOIN base b ON r.business_id = b.business_id
  GROUP BY 1, 2, 3
)
SELECT m.city_key, m.state, m.month, m.reviews, m.avg_stars,
  m.reviews - coalesce(p.reviews, 0) AS reviews_change, m.avg_stars - p.avg_stars AS avg_stars_change
FROM m LEFT JOIN m p ON p.city_key IS NOT DISTINCT FROM m.city_key AND p.state IS NOT DISTINCT FROM m.state
  AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

REVIEW_TOTALS_BY_LEVEL_SQL = rf"""
WITH base AS (
  SELECT business_id, state,
    nullif(lower(trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g'))), '') AS city_key
  FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC NULLS LAST, stars DESC NULLS LAST,
          is_open DESC NULLS LAST, name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) AS _rn FROM business)
  WHERE _rn = 1
), cats AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g') AS category FROM business)
  WHERE category <> ''
), r AS (
  SELECT b.state, b.city_key, CAST(substr(d.date, 1, 4) AS INT) AS year, d.business_id, d.user_id, d.stars
  FROM {_DATED} d JOIN base b ON d.business_id = b.business_id
), plain AS (
  SELECT state, city_key, NULL AS category, year, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(stars) AS avg_stars,
    concat_ws('+', CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(city_key) = 0 THEN 'city_key' END,
              CASE WHEN grouping(year) = 0 THEN 'year' END) AS level
  FROM r GROUP BY GROUPING SETS ((), (year), (state), (state, year), (state, city_key), (state, city_key, year))
), listed AS (
  SELECT state, city_key, category, year, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(stars) AS avg_stars,
    concat_ws('+', CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(city_key) = 0 THEN 'city_key' END, 'category',
              CASE WHEN grouping(year) = 0 THEN 'year' END) AS level
  FROM r LEFT JOIN cats USING (business_id)
  GROUP BY GROUPING SETS ((category), (category, year), (state, category), (state, category, year),
                          (state, city_key, category), (state, city_key, category, year))
)
SELECT CASE WHEN level = '' THEN 'total' ELSE level END AS level, state, city_key, category, year, reviews, reviewers, avg_stars
FROM (SELECT * FROM plain UNION ALL SELECT * FROM listed) WHERE reviews > 0
"""

ELITE_MEMBER_ACTIVITY_SQL = rf"""
WITH parts AS (
  SELECT user_id, regexp_replace(unnest(string_split(elite, ',')), '^\s+|\s+$', '', 'g') AS part FROM users
), e AS (
  SELECT DISTINCT user_id, CAST(part AS INT) AS year FROM parts WHERE regexp_full_match(part, '[0-9]{{4}}')
), w AS (
  SELECT user_id, CAST(substr(date, 1, 4) AS INT) AS year, 1 AS review, 0 AS tip FROM {_DATED}
  UNION ALL
  SELECT user_id, CAST(substr(date, 1, 4) AS INT), 0, 1 FROM tip WHERE {VALID_TIMESTAMP_SQL.format(v='date')}
), j AS (
  SELECT e.user_id, e.year,
    coalesce(sum(w.review) FILTER (w.year = e.year), 0) AS reviews, coalesce(sum(w.tip) FILTER (w.year = e.year), 0) AS tips,
    count(DISTINCT w.year) FILTER (w.year <> e.year) AS other_years,
    sum(w.review) FILTER (w.year <> e.year) AS other_reviews, sum(w.tip) FILTER (w.year <> e.year) AS other_tips
  FROM e LEFT JOIN w ON w.user_id = e.user_id
  GROUP BY e.user_id, e.year
)
SELECT user_id, year, CAST(reviews AS BIGINT) AS reviews, CAST(tips AS BIGINT) AS tips, other_years,
  other_reviews / nullif(other_years, 0) AS other_reviews_avg, other_tips / nullif(other_years, 0) AS other_tips_avg
FROM j
"""

REVIEWER_RETENTION_SQL = f"""
WITH y AS (
  SELECT DISTINCT user_id, CAST(substr(date, 1, 4) AS INT) AS year FROM {_DATED} WHERE user_id IS NOT NULL
), c AS (SELECT user_id, min(year) AS cohort FROM y GROUP BY user_id)
SELECT c.cohort, y.year, count(*) AS reviewers,
  count(*) / (SELECT count(*) FROM c c2 WHERE c2.cohort = c.cohort) AS share
FROM y JOIN c ON y.user_id = c.user_id
GROUP BY c.cohort, y.year
"""
