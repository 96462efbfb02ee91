"""Validation of an export: versions, keys, references, missing values and
malformed date texts.

Every check is an aggregate over the tables, so the whole export is checked
in a few passes; per-key work is pre-aggregated before any join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.dates import is_date_optional_time_text, is_timestamp_text
from revlens.operators.dedupe import current_reviews
from revlens.session import run_dir


def dedupe_reviews(review: DataFrame) -> DataFrame:
    """One row per review_id: its current version."""
    return current_reviews(review)


# --------------------------------------------------------------- references
# (check name, referring table, referring column, target table, target key)
REFERENCES = (
    ("review.business_id", "review", "business_id", "business", "business_id"),
    ("tip.business_id", "tip", "business_id", "business", "business_id"),
    ("photos.business_id", "photos", "business_id", "business", "business_id"),
    ("business_updates.business_id", "business_updates", "business_id", "business", "business_id"),
    ("review.user_id", "review", "user_id", "users", "user_id"),
    ("tip.user_id", "tip", "user_id", "users", "user_id"),
    ("users.friends", "users", "friends", "users", "user_id"),
)


def referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: refs, null_refs, orphan_refs (non-NULL references with
    no matching key) and orphan_keys (distinct such values).

    References are first counted per distinct value, so a value used a
    million times is joined once; all checks share one join against the
    distinct keys of their targets.
    """
    refs = []
    for check, table, column, target, _ in REFERENCES:
        df = tables[table]
        if column == "friends":
            values = df.select(F.explode("friends").alias("ref"))
        else:
            values = df.select(F.col(column).alias("ref"))
        refs.append(values.select(F.lit(check).alias("check"), F.lit(target).alias("target"), "ref"))
    all_refs = refs[0]
    for r in refs[1:]:
        all_refs = all_refs.unionByName(r)
    counted = all_refs.groupBy("check", "target", "ref").agg(F.count(F.lit(1)).alias("n"))
    keys = (
        tables["business"].select(F.lit("business").alias("target"), F.col("business_id").alias("ref"))
        .unionByName(tables["users"].select(F.lit("users").alias("target"), F.col("user_id").alias("ref")))
        .where(F.col("ref").isNotNull())
        .distinct()
        .withColumn("known", F.lit(True))
    )
    joined = counted.join(keys, ["target", "ref"], "left")
    orphan = F.col("ref").isNotNull() & F.col("known").isNull()
    summary = joined.groupBy("check").agg(
        F.sum("n").alias("refs"),
        F.sum(F.when(F.col("ref").isNull(), F.col("n")).otherwise(0)).alias("null_refs"),
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_refs"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_keys"),
    )
    names = tables["business"].sparkSession.createDataFrame(
        [(c[0],) for c in REFERENCES], "check string"
    )
    # Checks without any reference still get a row of zeros.
    return names.join(summary, "check", "left").select(
        "check",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("refs", "null_refs", "orphan_refs", "orphan_keys")],
    )


# ------------------------------------------------------------ duplicate keys
KEYS = (("business", "business_id"), ("users", "user_id"), ("review", "review_id"), ("photos", "photo_id"))


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys present in two or more rows: table, key_value, copies,
    distinct_rows (distinct full rows among them; NULLs compare equal).

    Identical rows are collapsed first (a partial aggregate), so each key's
    second step sees one row per distinct version, never all copies.
    """
    parts = []
    for table, key in KEYS:
        df = tables[table]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = (
            versions.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") >= 2)
        )
        parts.append(
            per_key.select(
                F.lit(table).alias("table"),
                F.col(key).cast("string").alias("key_value"),
                F.col("copies").cast("long").alias("copies"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------- null profile
PROFILED = ("business", "users", "review", "tip", "photos", "business_updates", "raw_lines")


def null_profile(tables: Mapping[str, DataFrame], names=PROFILED) -> DataFrame:
    """Per table and top-level column: rows, nulls, blanks (empty or white
    space only; NULL for non-string columns). One aggregate pass per table."""
    parts = []
    for table in names:
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.count(F.when(c.rlike(r"^\s*$"), 1)).alias(f"_b{i}"))
        counted = df.agg(*aggs)
        entries = []
        for i, field in enumerate(df.schema.fields):
            blanks = F.col(f"_b{i}") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("long")
            entries.append(
                F.struct(
                    F.lit(field.name).alias("column"),
                    F.col(f"_n{i}").cast("long").alias("nulls"),
                    blanks.cast("long").alias("blanks"),
                )
            )
        parts.append(
            counted.select(F.col("_rows").cast("long").alias("rows"), F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table).alias("table"), "e.column", "rows", "e.nulls", "e.blanks")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- date layouts
DATE_COLUMNS = (
    ("review", "date", "timestamp"),
    ("tip", "date", "timestamp"),
    ("users", "member_since", "date_optional_time"),
)


def _date_ok(column: str, layout: str):
    return is_timestamp_text(column) if layout == "timestamp" else is_date_optional_time_text(column)


def invalid_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL date texts that break their column's layout: table, column,
    value, rows. Values are counted before they are checked."""
    parts = []
    for table, column, layout in DATE_COLUMNS:
        counted = (
            tables[table].where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            counted.where(~_date_ok("value", layout)).select(
                F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ quality report
def quality_rules(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Rule name -> the failing rows of that rule (rows of one table)."""
    t = tables

    def repeated(df: DataFrame, key: str) -> DataFrame:
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
        return df.join(dup, key, "left_semi")

    def unknown(df: DataFrame, column: str, target: DataFrame, key: str) -> DataFrame:
        keys = target.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
        return df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")

    stars_b = F.col("stars")
    return {
        "business_id_unique": repeated(t["business"], "business_id"),
        "user_id_unique": repeated(t["users"], "user_id"),
        "review_id_unique": repeated(t["review"], "review_id"),
        "review_business_known": unknown(t["review"], "business_id", t["business"], "business_id"),
        "tip_business_known": unknown(t["tip"], "business_id", t["business"], "business_id"),
        "photos_business_known": unknown(t["photos"], "business_id", t["business"], "business_id"),
        "review_user_known": unknown(t["review"], "user_id", t["users"], "user_id"),
        "tip_user_known": unknown(t["tip"], "user_id", t["users"], "user_id"),
        "review_stars_range": t["review"].where(F.col("stars").isNull() | ~F.col("stars").between(1, 5)),
        "business_stars_range": t["business"].where(
            stars_b.isNull() | ~stars_b.between(1, 5) | (stars_b * 2 != F.floor(stars_b * 2))
        ),
        "review_date_valid": t["review"].where(~is_timestamp_text("date")),
        "member_since_valid": t["users"].where(~is_date_optional_time_text("member_since")),
    }


def data_quality_report(tables: Mapping[str, DataFrame], quarantine: str | None = None) -> DataFrame:
    """Run every rule, write each rule's failing rows to ``quarantine/<rule>``
    and return rule, failing_rows, passed.

    The counts are read back from the written quarantine, so the rules run
    once. ``quarantine`` must not exist yet (nothing is overwritten); without
    it a fresh folder under the work area is used.
    """
    spark = tables["business"].sparkSession
    target = quarantine or f"{run_dir(spark, 'quality')}/quarantine"
    counts = []
    for rule, failing in quality_rules(tables).items():
        path = f"{target}/{rule}"
        failing.write.parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("failing_rows"))
            .select(F.lit(rule).alias("rule"), "failing_rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("rule", F.col("failing_rows").cast("long"), (F.col("failing_rows") == 0).alias("passed"))


# ------------------------------------------------------- reference SQL
# Plain SQL (DuckDB) over the stored tables stating what each check returns;
# the tests compare the DataFrame plans above with it.
CURRENT_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY ingested_at DESC, useful DESC NULLS LAST, text DESC NULLS LAST,
             user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST,
             funny DESC NULLS LAST, cool DESC NULLS LAST, date DESC NULLS LAST) AS _rn
  FROM review)
WHERE _rn = 1
"""

DEDUPE_REVIEWS_SQL = CURRENT_REVIEWS_SQL

REFERENTIAL_INTEGRITY_SQL = """
WITH refs AS (
  SELECT 'review.business_id' AS chk, business_id AS ref, 'business' AS target FROM review
  UNION ALL SELECT 'tip.business_id', business_id, 'business' FROM tip
  UNION ALL SELECT 'photos.business_id', business_id, 'business' FROM photos
  UNION ALL SELECT 'business_updates.business_id', business_id, 'business' FROM business_updates
  UNION ALL SELECT 'review.user_id', user_id, 'users' FROM review
  UNION ALL SELECT 'tip.user_id', user_id, 'users' FROM tip
  UNION ALL SELECT 'users.friends', unnest(friends), 'users' FROM users
), keys AS (
  SELECT DISTINCT 'business' AS target, business_id AS ref FROM business
  UNION SELECT DISTINCT 'users', user_id FROM users
)
SELECT r.chk AS "check",
       count(*) AS refs,
       count(*) FILTER (WHERE r.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE r.ref IS NOT NULL AND k.ref IS NULL) AS orphan_refs,
       count(DISTINCT r.ref) FILTER (WHERE r.ref IS NOT NULL AND k.ref IS NULL) AS orphan_keys
FROM refs r LEFT JOIN keys k ON r.target = k.target AND r.ref = k.ref
GROUP BY r.chk
"""

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS "table", CAST({key} AS VARCHAR) AS key_value, count(*) AS copies,
       count(DISTINCT t) AS distinct_rows
FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"""
    for table, key in KEYS
)

# The stored tables' columns, with whether each holds text.
PROFILED_COLUMNS = {
    "business": [("business_id", 1), ("name", 1), ("address", 1), ("city", 1), ("state", 1),
                 ("postal_code", 1), ("latitude", 0), ("longitude", 0), ("stars", 0),
                 ("review_count", 0), ("is_open", 0), ("categories", 1), ("hours", 0)],
    "users": [("user_id", 1), ("name", 1), ("review_count", 0), ("member_since", 1), ("useful", 0),
              ("fans", 0), ("average_stars", 0), ("elite", 1), ("friends", 0)],
    "review": [("review_id", 1), ("user_id", 1), ("business_id", 1), ("stars", 0), ("useful", 0),
               ("funny", 0), ("cool", 0), ("text", 1), ("date", 1), ("ingested_at", 0)],
    "tip": [("business_id", 1), ("user_id", 1), ("text", 1), ("date", 1), ("compliment_count", 0)],
    "photos": [("photo_id", 1), ("business_id", 1), ("caption", 1), ("label", 1)],
    "business_updates": [("change_id", 0), ("business_id", 1), ("op", 1), ("changed_at", 0),
                         ("name", 1), ("city", 1), ("state", 1), ("stars", 0),
                         ("review_count", 0), ("is_open", 0)],
    "raw_lines": [("archive", 1), ("member", 1), ("line_no", 0), ("line", 1)],
}

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS "table", '{col}' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE "{col}" IS NULL) AS nulls,
       {f"count(*) FILTER (WHERE regexp_matches({col}, '^[[:space:]]*$'))" if is_text else "CAST(NULL AS BIGINT)"} AS blanks
FROM {table}"""
    for table, cols in PROFILED_COLUMNS.items()
    for col, is_text in cols
)

_TS_OK = ("(regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
          "AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
_DATE_OK = ("(regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
            "AND coalesce(try_strptime({v}, '%Y-%m-%d %H:%M:%S'), try_strptime({v}, '%Y-%m-%d')) IS NOT NULL)")

INVALID_DATES_SQL = f"""
SELECT 'review' AS "table", 'date' AS "column", date AS value, count(*) AS rows
FROM review WHERE date IS NOT NULL AND NOT {_TS_OK.format(v='date')} GROUP BY date
UNION ALL
SELECT 'tip', 'date', date, count(*)
FROM tip WHERE date IS NOT NULL AND NOT {_TS_OK.format(v='date')} GROUP BY date
UNION ALL
SELECT 'users', 'member_since', member_since, count(*)
FROM users WHERE member_since IS NOT NULL AND NOT {_DATE_OK.format(v='member_since')} GROUP BY member_since
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH counts AS (
  SELECT 'business_id_unique' AS rule, count(*) AS n FROM business
    WHERE business_id IN (SELECT business_id FROM business GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'user_id_unique', count(*) FROM users
    WHERE user_id IN (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'review_id_unique', count(*) FROM review
    WHERE review_id IN (SELECT review_id FROM review GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'review_business_known', count(*) FROM review
    WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business)
  UNION ALL SELECT 'tip_business_known', count(*) FROM tip
    WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business)
  UNION ALL SELECT 'photos_business_known', count(*) FROM photos
    WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business)
  UNION ALL SELECT 'review_user_known', count(*) FROM review
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'tip_user_known', count(*) FROM tip
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'review_stars_range', count(*) FROM review
    WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'business_stars_range', count(*) FROM business
    WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5 OR stars * 2 <> floor(stars * 2)
  UNION ALL SELECT 'review_date_valid', count(*) FROM review
    WHERE date IS NULL OR NOT {_TS_OK.format(v='date')}
  UNION ALL SELECT 'member_since_valid', count(*) FROM users
    WHERE member_since IS NULL OR NOT {_DATE_OK.format(v='member_since')}
)
SELECT rule, n AS failing_rows, n = 0 AS passed FROM counts
"""
