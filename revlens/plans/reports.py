"""The five ranked reports, the variants their descriptions promise, and the
suite that runs any set of them over datasets loaded once.

Every report breaks ties on its other output columns, so the first N rows
are repeatable. Facts (reviews, tips, photos) are aggregated by their join
key before they meet a dimension wherever the result allows it: a hot
business or user then costs one partial-aggregate row per task instead of a
skewed join partition, and the shuffle carries counts, not rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import year_of_date
from revlens.functions.text import compact_json
from revlens.operators.topn import check_limit, top_n, top_n_with_position

DEFAULT_N = 20


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


# ---------------------------------------------------------------- orders
# Each report's total order as (column, descending) pairs; NULLs sort last.
MOST_USEFUL_ORDER = (("useful", True), ("city", False), ("name", False))
TOP_USERS_ORDER = (("review_count", True), ("city", False), ("user_id", False))
PHOTOS_ORDER = (("stars", True), ("name", False), ("city", False), ("state", False))
EARLY_TIPPERS_ORDER = (("count", True), ("user_id", False))
CITIES_ORDER = (("review_count", True), ("city", False))
REVIEWERS_ORDER = (("review_count", True), ("city", False), ("user_id", False))


def order_by(spec) -> tuple[Column, ...]:
    """Columns for an order given as (column, descending) pairs."""
    return tuple(_desc(c) if desc else _asc(c) for c, desc in spec)


# ------------------------------------------------------- unordered pieces
def _copies(count: str, n: int | None):
    """As many copies of a row as a top-``n`` can use (all for None)."""
    limit = F.col(count) if n is None else F.least(F.col(count), F.lit(max(n, 1)).cast("long"))
    return F.explode(F.sequence(F.lit(1).cast("long"), limit))


def useful_review_pairs(business: DataFrame, review: DataFrame, min_stars: float = 3,
                        inclusive: bool = False, n: int | None = None) -> DataFrame:
    """(city, name, useful) for each review of a business above ``min_stars``.

    NULL stars fail; a review's own stars play no role; orphans drop; a
    business row present twice pairs twice. Reviews are first counted per
    (business, useful) -- most reviews share a handful of useful values --
    so the join carries counts, and each pair is repeated only as often as a
    top-``n`` can use.
    """
    stars = F.col("stars")
    keep = stars >= min_stars if inclusive else stars > min_stars
    b = business.where(keep).select("business_id", "city", "name")
    counts = (
        review.where(F.col("business_id").isNotNull())
        .groupBy("business_id", "useful")
        .agg(F.count(F.lit(1)).alias("_reviews"))
    )
    return (
        b.join(counts, "business_id")
        .select("city", "name", "useful", _copies("_reviews", n).alias("_copy"))
        .drop("_copy")
    )


def tip_counts_by_city_user(business: DataFrame, tip: DataFrame) -> DataFrame:
    """(city, user_id, tips): business-tip pairs counted per city and user."""
    per_business = tip.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("tips"))
    return (
        business.select("business_id", "city")
        .join(per_business, "business_id")
        .groupBy("city", "user_id")
        .agg(F.sum("tips").alias("tips"))
    )


def city_user_review_counter_sums(business: DataFrame, tip: DataFrame, users: DataFrame) -> DataFrame:
    """Per (city, user_id): users.review_count summed over all
    business-tip-user triples; NULL when every value is NULL.

    A group's triples are its business-tip pairs times the user's rows, so the
    sum is (pairs) x (sum of the user's counters). Both factors are computed by
    aggregating before the join.
    """
    per_user = users.groupBy("user_id").agg(F.sum("review_count").alias("counter_sum"))
    return (
        tip_counts_by_city_user(business, tip)
        .join(per_user, "user_id")
        .select("city", "user_id", (F.col("tips") * F.col("counter_sum")).alias("review_count"))
    )


def photo_pairs_capped(business: DataFrame, photos: DataFrame, n: int | None) -> DataFrame:
    """Business rows repeated once per photo, as many copies as a top-``n`` can use.

    A business with k photos yields k identical output rows; a top-n needs at
    most n of them, so a business with many photos never fans out further.
    """
    counts = (
        photos.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("photos"))
    )
    return (
        business.select("business_id", "name", "city", "state", "stars")
        .join(counts, "business_id")
        .select("name", "city", "state", "stars", _copies("photos", n).alias("_copy"))
        .drop("_copy")
    )


def early_user_tip_counts(users: DataFrame, tip: DataFrame, before_year: int = 2017) -> DataFrame:
    """(user_id, count): tips per user, counted once per qualifying users row."""
    early = users.where(year_of_date("member_since") < before_year).select("user_id")
    tips = tip.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("tips"))
    return early.join(tips, "user_id").groupBy("user_id").agg(F.sum("tips").alias("count"))


def review_counter_by_city(business: DataFrame) -> DataFrame:
    """(city, review_count): stored counters summed per city as stored."""
    return business.groupBy("city").agg(F.sum("review_count").alias("review_count"))


# ----------------------------------------------------------------- reports
def most_useful_reviews(business: DataFrame, review: DataFrame, n: int | None = DEFAULT_N,
                        min_stars: float = 3, inclusive: bool = False) -> DataFrame:
    """The N most useful reviews of businesses rated above ``min_stars``
    (strictly, unless ``inclusive``): city, name, useful."""
    n = check_limit(n)
    pairs = useful_review_pairs(business, review, min_stars, inclusive, n)
    return top_n(pairs, order_by(MOST_USEFUL_ORDER), n)


def most_useful_reviews_inclusive(business: DataFrame, review: DataFrame, n: int | None = DEFAULT_N,
                                  min_stars: float = 3) -> DataFrame:
    """``most_useful_reviews`` counting businesses with at least ``min_stars``."""
    return most_useful_reviews(business, review, n, min_stars, inclusive=True)


def top_users_by_city(business: DataFrame, tip: DataFrame, users: DataFrame,
                      n: int | None = DEFAULT_N) -> DataFrame:
    """Per city and tipping user, the user's stored review counter summed once
    per tip; the N largest overall: city, user_id, review_count."""
    return top_n(city_user_review_counter_sums(business, tip, users), order_by(TOP_USERS_ORDER), n)


def top_reviewers_by_city(business: DataFrame, review: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """Per city and user, the number of reviews written there (review rows
    with a user, joined to business rows); the N largest."""
    per_business = (
        review.where(F.col("user_id").isNotNull())
        .groupBy("business_id", "user_id")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    counts = (
        business.select("business_id", "city")
        .join(per_business, "business_id")
        .groupBy("city", "user_id")
        .agg(F.sum("pairs").alias("review_count"))
    )
    return top_n(counts, order_by(REVIEWERS_ORDER), n)


def businesses_with_photos(business: DataFrame, photos: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """Businesses with photos, best rated first, one row per photo:
    name, city, state, stars."""
    n = check_limit(n)
    return top_n(photo_pairs_capped(business, photos, n), order_by(PHOTOS_ORDER), n)


def businesses_with_photos_once(business: DataFrame, photos: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """Each business row with at least one photo, once; look-alike rows stay
    separate rows."""
    having = business.join(photos.select("business_id").distinct(), "business_id", "left_semi")
    return top_n(having.select("name", "city", "state", "stars"), order_by(PHOTOS_ORDER), n)


def top_early_tippers(users: DataFrame, tip: DataFrame, n: int | None = DEFAULT_N,
                      before_year: int = 2017) -> DataFrame:
    """Users who signed up before ``before_year`` ranked by tips written:
    user_id, count."""
    return top_n(early_user_tip_counts(users, tip, before_year), order_by(EARLY_TIPPERS_ORDER), n)


def most_reviewed_cities(business: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """Cities ranked by the sum of their businesses' stored review counters."""
    return top_n(review_counter_by_city(business), order_by(CITIES_ORDER), n)


# ------------------------------------------------------------------- suite
REPORTS = (
    "most_useful_reviews",
    "top_users_by_city",
    "businesses_with_photos",
    "top_early_tippers",
    "most_reviewed_cities",
)

REPORT_INPUTS = {
    "most_useful_reviews": ("business", "review"),
    "top_users_by_city": ("business", "tip", "users"),
    "businesses_with_photos": ("business", "photos"),
    "top_early_tippers": ("users", "tip"),
    "most_reviewed_cities": ("business",),
}


def _report_frame(name: str, t: Mapping[str, DataFrame], n: int | None) -> tuple[DataFrame, tuple]:
    if name == "most_useful_reviews":
        return useful_review_pairs(t["business"], t["review"], n=n), MOST_USEFUL_ORDER
    if name == "top_users_by_city":
        return city_user_review_counter_sums(t["business"], t["tip"], t["users"]), TOP_USERS_ORDER
    if name == "businesses_with_photos":
        return photo_pairs_capped(t["business"], t["photos"], n), PHOTOS_ORDER
    if name == "top_early_tippers":
        return early_user_tip_counts(t["users"], t["tip"]), EARLY_TIPPERS_ORDER
    return review_counter_by_city(t["business"]), CITIES_ORDER


def check_selection(reports: Sequence[str] | None) -> list[str]:
    chosen = list(REPORTS) if reports is None else list(reports)
    if not chosen:
        raise ValueError("no report selected")
    unknown = [r for r in chosen if r not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(unknown)}; choose from {', '.join(REPORTS)}")
    return list(dict.fromkeys(chosen))


def needed_datasets(reports: Sequence[str]) -> list[str]:
    return sorted({d for r in reports for d in REPORT_INPUTS[r]})


def report_suite(datasets: Mapping[str, DataFrame], reports: Sequence[str] | None = None,
                 n: int | None = DEFAULT_N) -> DataFrame:
    """Run the chosen reports with one row limit and return them as one table:
    report, position (1-based), row_json (compact JSON of the report's row).

    ``datasets`` maps dataset names to DataFrames loaded once by the caller;
    every report reads those same DataFrames.
    """
    chosen = check_selection(reports)
    n = check_limit(n)
    missing = [d for d in needed_datasets(chosen) if d not in datasets]
    if missing:
        raise ValueError(f"missing datasets: {', '.join(missing)}")
    parts = []
    for name in chosen:
        frame, order = _report_frame(name, datasets, n)
        cols = frame.columns
        ranked = top_n_with_position(frame, order_by(order), n)
        parts.append(
            ranked.select(
                F.lit(name).alias("report"),
                F.col("position").cast("int").alias("position"),
                compact_json(*cols).alias("row_json"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Dataset names in an export for the tables the reports read.
EXPORT_NAMES = {"business": "business", "review": "review", "tip": "tip", "users": "user", "photos": "photos"}


def report_suite_from_landing(spark, landing_target: str, reports: Sequence[str] | None = None,
                              n: int | None = DEFAULT_N, merge_shards: bool = True) -> DataFrame:
    """The report suite straight from landed export files: the needed
    datasets are loaded once with their declared schemas (all missing ones
    named before any report runs) and every chosen report reads them."""
    from revlens.sources.catalog import load_datasets

    chosen = check_selection(reports)
    needed = needed_datasets(chosen)
    loaded = load_datasets(spark, landing_target, [EXPORT_NAMES[d] for d in needed], merge_shards=merge_shards)
    return report_suite({d: loaded[EXPORT_NAMES[d]] for d in needed}, chosen, n)


def report_suite_from_json(spark, folder: str, reports: Sequence[str] | None = None, n: int | None = DEFAULT_N,
                           renames: Mapping[str, Mapping[str, str]] | None = None, infer: bool = False) -> DataFrame:
    """The report suite over a folder of JSON-lines files, as an export
    unpacks; ``renames`` and ``infer`` as in ``load_json_folder``."""
    from revlens.sources.catalog import load_json_folder

    chosen = check_selection(reports)
    needed = needed_datasets(chosen)
    loaded = load_json_folder(spark, folder, [EXPORT_NAMES[d] for d in needed], renames=renames, infer=infer)
    return report_suite({d: loaded[EXPORT_NAMES[d]] for d in needed}, chosen, n)


# ------------------------------------------------------- reference SQL
# What each report returns, stated as plain SQL over tables named business,
# users, review, tip and photos (runs in DuckDB); the tests compare the
# DataFrame plans above with it.
MOST_USEFUL_REVIEWS_SQL = """
SELECT b.city, b.name, r.useful
FROM business b JOIN review r ON b.business_id = r.business_id
WHERE b.stars > 3
ORDER BY r.useful DESC NULLS LAST, b.city ASC NULLS LAST, b.name ASC NULLS LAST
LIMIT 20
"""

MOST_USEFUL_REVIEWS_INCLUSIVE_SQL = MOST_USEFUL_REVIEWS_SQL.replace("b.stars > 3", "b.stars >= 3")

TOP_USERS_BY_CITY_SQL = """
SELECT b.city, t.user_id, CAST(sum(u.review_count) AS BIGINT) AS review_count
FROM business b JOIN tip t ON b.business_id = t.business_id
JOIN users u ON u.user_id = t.user_id
GROUP BY b.city, t.user_id
ORDER BY review_count DESC NULLS LAST, b.city ASC NULLS LAST, t.user_id ASC NULLS LAST
LIMIT 20
"""

TOP_REVIEWERS_BY_CITY_SQL = """
SELECT b.city, r.user_id, count(*) AS review_count
FROM business b JOIN review r ON b.business_id = r.business_id
WHERE r.user_id IS NOT NULL
GROUP BY b.city, r.user_id
ORDER BY review_count DESC, b.city ASC NULLS LAST, r.user_id ASC
LIMIT 20
"""

BUSINESSES_WITH_PHOTOS_SQL = """
SELECT b.name, b.city, b.state, b.stars
FROM business b JOIN photos p ON b.business_id = p.business_id
ORDER BY b.stars DESC NULLS LAST, b.name ASC NULLS LAST, b.city ASC NULLS LAST, b.state ASC NULLS LAST
LIMIT 20
"""

BUSINESSES_WITH_PHOTOS_ONCE_SQL = """
SELECT b.name, b.city, b.state, b.stars
FROM business b
WHERE EXISTS (SELECT 1 FROM photos p WHERE p.business_id = b.business_id)
ORDER BY b.stars DESC NULLS LAST, b.name ASC NULLS LAST, b.city ASC NULLS LAST, b.state ASC NULLS LAST
LIMIT 20
"""

# Sign-up year: the text without surrounding white space must be YYYY,
# YYYY-M[M] or YYYY-M[M]-D[D] (then optionally a space or 'T' and anything),
# naming a day that exists.
SIGNUP_YEAR_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(member_since, '^\s+|\s+$', '', 'g') AS _txt FROM users
), p AS (
  SELECT *,
    regexp_matches(_txt, '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$') AS _ok,
    CAST(NULLIF(regexp_extract(_txt, '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$', 1), '') AS INT) AS _y,
    coalesce(CAST(NULLIF(regexp_extract(_txt, '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$', 2), '') AS INT), 1) AS _m,
    coalesce(CAST(NULLIF(regexp_extract(_txt, '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$', 3), '') AS INT), 1) AS _d
  FROM t
)
SELECT * EXCLUDE (_txt, _ok, _y, _m, _d),
  CASE WHEN _ok AND _m BETWEEN 1 AND 12 AND _d >= 1 AND _d <= CASE
      WHEN _m = 2 THEN CASE WHEN (_y % 4 = 0 AND _y % 100 <> 0) OR _y % 400 = 0 THEN 29 ELSE 28 END
      WHEN _m IN (4, 6, 9, 11) THEN 30 ELSE 31 END
    THEN _y END AS signup_year
FROM p
"""

TOP_EARLY_TIPPERS_SQL = f"""
WITH u AS ({SIGNUP_YEAR_SQL})
SELECT t.user_id, count(*) AS count
FROM u JOIN tip t ON u.user_id = t.user_id
WHERE u.signup_year < 2017
GROUP BY t.user_id
ORDER BY count DESC, t.user_id ASC
LIMIT 20
"""

MOST_REVIEWED_CITIES_SQL = """
SELECT city, CAST(sum(review_count) AS BIGINT) AS review_count
FROM business
GROUP BY city
ORDER BY review_count DESC NULLS LAST, city ASC NULLS LAST
LIMIT 20
"""


def _suite_part(name: str, sql: str, cols: tuple[str, ...], order: tuple) -> str:
    order_sql = ", ".join(f"{c} {'DESC' if d else 'ASC'} NULLS LAST" for c, d in order)
    fields = ", ".join(f"{c} := {c}" for c in cols)
    return (f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order_sql}) AS INT) AS position, "
            f"to_json(struct_pack({fields})) AS row_json FROM ({sql}) AS r_{name}")


REPORT_SUITE_SQL = " UNION ALL ".join([
    _suite_part("most_useful_reviews", MOST_USEFUL_REVIEWS_SQL, ("city", "name", "useful"), MOST_USEFUL_ORDER),
    _suite_part("top_users_by_city", TOP_USERS_BY_CITY_SQL, ("city", "user_id", "review_count"), TOP_USERS_ORDER),
    _suite_part("businesses_with_photos", BUSINESSES_WITH_PHOTOS_SQL, ("name", "city", "state", "stars"),
                PHOTOS_ORDER),
    _suite_part("top_early_tippers", TOP_EARLY_TIPPERS_SQL, ("user_id", "count"), EARLY_TIPPERS_ORDER),
    _suite_part("most_reviewed_cities", MOST_REVIEWED_CITIES_SQL, ("city", "review_count"), CITIES_ORDER),
])
