"""The building blocks of the reports, each usable on its own: projections,
filters, the joins between datasets, the sums and counts, and the ordered
listings with positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import year_of_date as _year_of_date
from revlens.operators.topn import top_n_with_position
from revlens.plans import reports


# ---------------------------------------------------------------- columns
def project_columns(business: DataFrame) -> DataFrame:
    """city, name, business_id, stars of every business row, repeats kept."""
    return business.select("city", "name", "business_id", "stars")


def filter_stars(business: DataFrame, threshold: float = 3) -> DataFrame:
    """Business rows rated strictly above ``threshold`` (NULL fails)."""
    return business.where(F.col("stars") > threshold).select("business_id", "name", "city", "stars")


def filter_joined_before(users: DataFrame, before_year: int = 2017) -> DataFrame:
    """user_id of each users row whose sign-up year is below ``before_year``."""
    return users.where(_year_of_date("member_since") < before_year).select("user_id")


def alias_column(users: DataFrame) -> DataFrame:
    """One row: the total of the users' stored review counters."""
    return users.agg(F.sum("review_count").alias("review_count"))


def year_of_date(users: DataFrame) -> DataFrame:
    """Each distinct sign-up text with the year it reads as (NULL if none)."""
    texts = users.where(F.col("member_since").isNotNull()).select("member_since").distinct()
    return texts.select("member_since", _year_of_date("member_since").alias("year"))


# ------------------------------------------------------------------ joins
def drop_join_key(tip: DataFrame, users: DataFrame) -> DataFrame:
    """Tips joined to users on user_id, the key kept once."""
    return tip.select("user_id", "business_id").join(
        users.select("user_id", "review_count"), "user_id"
    )


def join_business_review(business: DataFrame, review: DataFrame, min_stars: float = 3) -> DataFrame:
    """Reviews of businesses above ``min_stars``, one row per pair."""
    b = business.where(F.col("stars") > min_stars).select("business_id", "city", "name", "stars")
    return b.join(review.select("business_id", "review_id", "useful"), "business_id")


def join_business_tip(business: DataFrame, tip: DataFrame) -> DataFrame:
    """Each tip with the city of its business: city, user_id, business_id."""
    return (
        business.select("business_id", "city")
        .join(tip.select("business_id", "user_id"), "business_id")
        .select("city", "user_id", "business_id")
    )


def join_business_tip_user(business: DataFrame, tip: DataFrame, users: DataFrame) -> DataFrame:
    """business -> tip -> users on two keys: city, user_id, review_count."""
    return (
        join_business_tip(business, tip)
        .join(users.select("user_id", "review_count"), "user_id")
        .select("city", "user_id", "review_count")
    )


def join_business_photos(business: DataFrame, photos: DataFrame) -> DataFrame:
    """Businesses paired with their photos, one row per pair."""
    return business.select("business_id", "name", "city", "state", "stars").join(
        photos.select("business_id", "photo_id"), "business_id"
    )


def join_user_tip(users: DataFrame, tip: DataFrame, before_year: int = 2017) -> DataFrame:
    """Tips of users who signed up before ``before_year``: user_id,
    business_id, date (of the tip)."""
    return filter_joined_before(users, before_year).join(
        tip.select("user_id", "business_id", "date"), "user_id"
    )


# ----------------------------------------------------------- aggregations
def sum_by_city(business: DataFrame) -> DataFrame:
    """Stored review counters summed per city, all cities."""
    return reports.review_counter_by_city(business)


def sum_by_city_user(business: DataFrame, tip: DataFrame, users: DataFrame) -> DataFrame:
    """Users' counters summed over business-tip-user triples per city and user."""
    return reports.city_user_review_counter_sums(business, tip, users)


def count_by_user(users: DataFrame, tip: DataFrame, before_year: int = 2017) -> DataFrame:
    """Tips per user among users who signed up before ``before_year``."""
    return reports.early_user_tip_counts(users, tip, before_year)


# ---------------------------------------------------------- ordered lists
def sort_desc(business: DataFrame, n: int | None = 100) -> DataFrame:
    """Businesses by stored review counter, largest first, with positions."""
    order = (
        F.col("review_count").desc_nulls_last(),
        F.col("business_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    )
    rows = business.select("business_id", "name", "city", "review_count")
    return top_n_with_position(rows, order, n).select(
        "position", "business_id", "name", "city", "review_count"
    )


def sort_asc(users: DataFrame, n: int | None = 100) -> DataFrame:
    """Users by sign-up text, oldest first, with positions."""
    order = (
        F.col("member_since").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("review_count").asc_nulls_last(),
    )
    rows = users.select("user_id", "member_since", "review_count")
    return top_n_with_position(rows, order, n).select("position", "user_id", "member_since")


def most_useful_review_rows(review: DataFrame, n: int | None = 50) -> DataFrame:
    """Review rows by usefulness with a repeatable order and positions."""
    order = (
        F.col("useful").desc_nulls_last(),
        F.col("review_id").asc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
    )
    rows = review.select("review_id", "useful", "ingested_at")
    return top_n_with_position(rows, order, n).select("position", "review_id", "useful", "ingested_at")


# ------------------------------------------------------- reference SQL
# Plain SQL (DuckDB) over the stored tables stating what each block returns;
# the tests compare the DataFrame plans above with it.
PROJECT_COLUMNS_SQL = "SELECT city, name, business_id, stars FROM business"

FILTER_STARS_SQL = "SELECT business_id, name, city, stars FROM business WHERE stars > 3"

FILTER_JOINED_BEFORE_SQL = f"""
WITH u AS ({reports.SIGNUP_YEAR_SQL})
SELECT user_id FROM u WHERE signup_year < 2017
"""

ALIAS_COLUMN_SQL = "SELECT CAST(sum(review_count) AS BIGINT) AS review_count FROM users"

YEAR_OF_DATE_SQL = f"""
WITH u AS ({reports.SIGNUP_YEAR_SQL})
SELECT DISTINCT member_since, signup_year AS year FROM u WHERE member_since IS NOT NULL
"""

DROP_JOIN_KEY_SQL = """
SELECT t.user_id, t.business_id, u.review_count
FROM tip t JOIN users u ON t.user_id = u.user_id
"""

JOIN_BUSINESS_REVIEW_SQL = """
SELECT b.business_id, b.city, b.name, b.stars, r.review_id, r.useful
FROM business b JOIN review r ON b.business_id = r.business_id
WHERE b.stars > 3
"""

JOIN_BUSINESS_TIP_SQL = """
SELECT b.city, t.user_id, b.business_id
FROM business b JOIN tip t ON b.business_id = t.business_id
"""

JOIN_BUSINESS_TIP_USER_SQL = """
SELECT b.city, t.user_id, u.review_count
FROM business b JOIN tip t ON b.business_id = t.business_id
JOIN users u ON t.user_id = u.user_id
"""

JOIN_BUSINESS_PHOTOS_SQL = """
SELECT b.business_id, b.name, b.city, b.state, b.stars, p.photo_id
FROM business b JOIN photos p ON b.business_id = p.business_id
"""

JOIN_USER_TIP_SQL = f"""
WITH u AS ({reports.SIGNUP_YEAR_SQL})
SELECT u.user_id, t.business_id, t.date
FROM u JOIN tip t ON u.user_id = t.user_id
WHERE u.signup_year < 2017
"""

SUM_BY_CITY_SQL = """
SELECT city, CAST(sum(review_count) AS BIGINT) AS review_count FROM business GROUP BY city
"""

SUM_BY_CITY_USER_SQL = """
SELECT b.city, t.user_id, CAST(sum(u.review_count) AS BIGINT) AS review_count
FROM business b JOIN tip t ON b.business_id = t.business_id
JOIN users u ON t.user_id = u.user_id
GROUP BY b.city, t.user_id
"""

COUNT_BY_USER_SQL = f"""
WITH u AS ({reports.SIGNUP_YEAR_SQL})
SELECT t.user_id, count(*) AS count
FROM u JOIN tip t ON u.user_id = t.user_id
WHERE u.signup_year < 2017
GROUP BY t.user_id
"""

SORT_DESC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC NULLS LAST, business_id ASC NULLS LAST,
                                     name ASC NULLS LAST, city ASC NULLS LAST) AS INT) AS position,
       business_id, name, city, review_count
FROM business
ORDER BY position
LIMIT 100
"""

SORT_ASC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY member_since ASC NULLS LAST, user_id ASC NULLS LAST,
                                     review_count ASC NULLS LAST) AS INT) AS position,
       user_id, member_since
FROM users
ORDER BY position
LIMIT 100
"""

TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY useful DESC NULLS LAST, review_id ASC NULLS LAST,
                                     ingested_at DESC NULLS LAST) AS INT) AS position,
       review_id, useful, ingested_at
FROM review
ORDER BY position
LIMIT 50
"""
