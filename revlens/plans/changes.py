"""Merging the business change feed into the stored business table, and the
full history of business records.

The merge is one aggregate, not a join: stored rows and incoming changes are
stacked and, per business, the row with the latest (changed_at, change_id)
wins; stored base rows carry no change and lose to any change. Deletes stay
in the stored state as tombstones so that a late, older upsert cannot bring a
deleted business back, which makes the merge order-free and idempotent:
replaying the feed in any order, or twice, gives the same table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import timestamp_of_text
from revlens.operators.dedupe import current_values, pick_version
from revlens.operators.sequence import with_last, with_next
from revlens.plans.quality import CURRENT_REVIEWS_SQL
from revlens.sources import fs

VALUE_COLUMNS = ("name", "city", "state", "stars", "review_count", "is_open")
STATE_COLUMNS = ("business_id", *VALUE_COLUMNS, "changed_at", "change_id", "op")
VERSION_PREFIX = "version="
MARKER = "_APPLIED"


def base_state(business: DataFrame) -> DataFrame:
    """One stored row per business (the greatest by review_count, stars,
    is_open, name, city, state; NULLs lowest), as merge state."""
    one = pick_version(business.select("business_id", *VALUE_COLUMNS), "business_id",
                       ["review_count", "stars", "is_open", "name", "city", "state"])
    return one.select(
        "business_id", *VALUE_COLUMNS,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit("base").alias("op"),
    )


def change_rows(updates: DataFrame) -> DataFrame:
    """The feed as merge state rows; a change delivered twice counts once."""
    return updates.dropDuplicates(["change_id"]).select(*STATE_COLUMNS)


def merge_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """New merge state: per business the latest of its stored row and its
    changes by (changed_at, change_id)."""
    stacked = state.select(*STATE_COLUMNS).unionByName(change_rows(updates))
    return pick_version(stacked, "business_id", ["changed_at", "change_id"])


def visible(state: DataFrame) -> DataFrame:
    """The business table a reader sees: no tombstones, last_change_id of the
    applied change (NULL for unchanged businesses)."""
    return state.where(F.col("op") != "delete").select(
        "business_id", *VALUE_COLUMNS, F.col("change_id").alias("last_change_id")
    )


def upsert_business_updates(business: DataFrame, updates: DataFrame) -> DataFrame:
    """The merged business table, computed in one pass."""
    return visible(merge_state(base_state(business), updates))


# ----------------------------------------------------------- stored table
def _versions(target: str) -> list[str]:
    return [d for d in fs.subdirs(target) if d.startswith(VERSION_PREFIX) and fs.exists(f"{target}/{d}/{MARKER}")]


def _applied(target: str, version: str) -> int:
    fs_, path = fs.resolve(f"{target}/{version}/{MARKER}")
    with fs_.open_input_stream(path) as fh:
        return int(json.loads(fh.read().decode())["max_change_id"])


def apply_updates(spark: SparkSession, target: str, business: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the feed into the stored table under ``target`` and return it.

    Each run merges ``updates`` into the newest complete version and writes a
    new one, whose marker records the highest change_id seen. A change that was
    merged before changes nothing, so a feed may be replayed, and a change that
    comes late, with a lower change_id than others, still counts. A stopped run
    leaves no marker and is ignored. Nothing is deleted.
    """
    target = target.rstrip("/")
    done = _versions(target)
    if done:
        last = done[-1]
        state = spark.read.parquet(f"{target}/{last}/state")
        watermark = _applied(target, last)
    else:
        state = base_state(business)
        watermark = -1
    # One number reaches the driver.
    top = updates.agg(F.max("change_id")).first()[0]
    if top is None and done:
        return visible(state)
    version = fs.next_version(target, VERSION_PREFIX)
    merge_state(state, updates).write.parquet(f"{version}/state")
    applied = max(watermark, -1 if top is None else top)
    fs.write_text(f"{version}/{MARKER}", json.dumps({"max_change_id": int(applied)}))
    return visible(spark.read.parquet(f"{version}/state"))


# ----------------------------------------------------------------- history
def business_history(updates: DataFrame) -> DataFrame:
    """Validity intervals of business records: one row per upsert with
    valid_from, valid_to (next change of the business, NULL if none) and
    is_current. A delete only closes the version before it. The next change
    is found without a per-business window, so a business with a huge
    history is spread over many tasks."""
    changes = updates.dropDuplicates(["change_id"])
    return (
        with_next(changes, "business_id", ["changed_at", "change_id"], "changed_at", "valid_to")
        .where(F.col("op") == "upsert")
        .select(
            "business_id", "change_id", F.col("changed_at").alias("valid_from"), "valid_to",
            "name", "city", "stars", "is_open", F.col("valid_to").isNull().alias("is_current"),
        )
    )


RECORD_COLUMNS = ("name", "city", "state", "stars", "is_open")


def reviews_with_business_then(business: DataFrame, updates: DataFrame, review: DataFrame) -> DataFrame:
    """Each current review with the business's record as it stood when the
    review was written: review_id, business_id, written_at, change_id and the
    record's name, city, state, business_stars and is_open.

    The record is that of the latest change made until then (change_id), all
    null after a delete; before any change it is the stored one. Records and
    reviews are stacked in order of time, and every review takes the last
    record before it, so a business with a third of all reviews is spread over
    many tasks.
    """
    def record(*columns) -> F.Column:
        return F.struct(*(F.when(F.col("op") != "delete", F.col(c)).alias(c) if c != "change_id" else F.col(c) for c in columns)).alias("record")

    records = base_state(business).unionByName(change_rows(updates)).select(
        "business_id", F.col("changed_at").alias("at"), F.lit(0).alias("kind"), F.coalesce("change_id", F.lit(-1)).alias("nth"),
        F.lit(None).cast("string").alias("review_id"), record("change_id", *RECORD_COLUMNS))
    written = timestamp_of_text("date")
    reviews = current_values(review, "business_id", "date").where(F.col("business_id").isNotNull() & written.isNotNull()).select(
        "business_id", written.alias("at"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("nth"), "review_id",
        F.lit(None).cast(records.schema["record"].dataType).alias("record"))
    # Stored records have no time and so come first.
    known = with_last(records.unionByName(reviews), "business_id", ["at", "kind", "nth", "review_id"], "record", "then").where("kind = 1")
    return known.select("review_id", "business_id", F.col("at").alias("written_at"), "then.change_id",
                        *(F.col(f"then.{c}").alias("business_stars" if c == "stars" else c) for c in RECORD_COLUMNS))


# ------------------------------------------------------- reference SQL
# Plain SQL (DuckDB) over business and business_updates stating what each
# job returns; the tests compare the DataFrame plans above with it.
UPSERT_BUSINESS_UPDATES_SQL = """
WITH base AS (
  SELECT * FROM (
    SELECT business_id, name, city, state, stars, review_count, is_open,
      row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC NULLS LAST,
        stars DESC NULLS LAST, is_open DESC NULLS LAST, name DESC NULLS LAST,
        city DESC NULLS LAST, state DESC NULLS LAST) AS _rn
    FROM business) WHERE _rn = 1
), ch AS (SELECT DISTINCT * FROM business_updates),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY changed_at DESC, change_id DESC) AS _rn
    FROM ch) WHERE _rn = 1
)
SELECT coalesce(l.business_id, b.business_id) AS business_id,
  CASE WHEN l.business_id IS NULL THEN b.name ELSE l.name END AS name,
  CASE WHEN l.business_id IS NULL THEN b.city ELSE l.city END AS city,
  CASE WHEN l.business_id IS NULL THEN b.state ELSE l.state END AS state,
  CASE WHEN l.business_id IS NULL THEN b.stars ELSE l.stars END AS stars,
  CASE WHEN l.business_id IS NULL THEN b.review_count ELSE l.review_count END AS review_count,
  CASE WHEN l.business_id IS NULL THEN b.is_open ELSE l.is_open END AS is_open,
  l.change_id AS last_change_id
FROM base b FULL OUTER JOIN last l ON b.business_id = l.business_id
WHERE l.op IS DISTINCT FROM 'delete'
"""

BUSINESS_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM business_updates),
w AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY business_id ORDER BY changed_at, change_id) AS valid_to FROM ch
)
SELECT business_id, change_id, changed_at AS valid_from, valid_to, name, city, stars, is_open,
       valid_to IS NULL AS is_current
FROM w WHERE op = 'upsert'
"""

REVIEWS_WITH_BUSINESS_THEN_SQL = f"""
WITH r AS (
  SELECT review_id, business_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS written_at
  FROM ({CURRENT_REVIEWS_SQL})
  WHERE business_id IS NOT NULL AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC NULLS LAST,
      stars DESC NULLS LAST, is_open DESC NULLS LAST, name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) AS _rn
    FROM business) WHERE _rn = 1
), found AS (
  SELECT * FROM (
    SELECT r.*, c.change_id, c.op, c.name, c.city, c.state, c.stars, c.is_open,
      row_number() OVER (PARTITION BY r.review_id ORDER BY c.changed_at DESC NULLS LAST, c.change_id DESC NULLS LAST) AS _rn
    FROM r LEFT JOIN (SELECT DISTINCT * FROM business_updates) c ON c.business_id = r.business_id AND c.changed_at <= r.written_at)
  WHERE _rn = 1
)
SELECT f.review_id, f.business_id, f.written_at, f.change_id,
  CASE WHEN f.change_id IS NULL THEN b.name WHEN f.op = 'upsert' THEN f.name END AS name,
  CASE WHEN f.change_id IS NULL THEN b.city WHEN f.op = 'upsert' THEN f.city END AS city,
  CASE WHEN f.change_id IS NULL THEN b.state WHEN f.op = 'upsert' THEN f.state END AS state,
  CASE WHEN f.change_id IS NULL THEN b.stars WHEN f.op = 'upsert' THEN f.stars END AS business_stars,
  CASE WHEN f.change_id IS NULL THEN b.is_open WHEN f.op = 'upsert' THEN f.is_open END AS is_open
FROM found f LEFT JOIN base b ON b.business_id = f.business_id
"""
