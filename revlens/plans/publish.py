"""Publishing a clean, consistent copy of the five datasets.

Each build is a new folder ``target/version=<number>-<id>/`` with one table
per dataset. Rows are written once, partitioned by ``failed``: the reference
that an orphan breaks, or ``none`` for published rows. The ``_COMPLETE``
marker comes last, so readers see the previous build until all five tables
are there, and nothing is deleted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.dedupe import current_reviews, pick_version
from revlens.plans.quality import CURRENT_REVIEWS_SQL
from revlens.sources import fs
from revlens.sources.ingest import COMPLETE, VERSION_PREFIX, complete_versions, latest_version
from revlens.tables import DATASETS

PUBLISHED = "none"
REFERENCES = {"review": ("business_id", "user_id"), "tip": ("business_id", "user_id"), "photos": ("business_id",)}


def one_per_key(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without repeated and outdated rows."""
    return {
        "business": pick_version(tables["business"], "business_id", ["review_count", "stars", "is_open", "name", "city", "state"]),
        "users": pick_version(tables["users"], "user_id", ["review_count"]),
        "review": current_reviews(tables["review"]),
        "tip": tables["tip"].distinct(),
        "photos": pick_version(tables["photos"], "photo_id", ["business_id", "label", "caption"]),
    }


def failed_reference(rows: DataFrame, known: Mapping[str, DataFrame], keys: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``failed``: the first of ``keys`` that is null or names no
    row of the table that ``known`` holds for it, else ``none``."""
    failed: Column = F.lit(PUBLISHED)
    columns = rows.columns
    for key in reversed(keys):
        rows = rows.join(known[key].select(key, F.lit(True).alias(f"_known_{key}")), key, "left")
        failed = F.when(F.col(f"_known_{key}").isNull(), F.lit(key)).otherwise(failed)
    return rows.select(*columns, failed.alias("failed"))


def _contents(table: DataFrame) -> list[str]:
    """Row count and an order-free checksum of a table."""
    rows = table.select(F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns]).cast("decimal(38,0)").alias("h"))
    return [str(v) for v in rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("h"), F.lit(0))).first()]


def _marker(version: str) -> dict:
    store, path = fs.resolve(f"{version}/{COMPLETE}")
    with store.open_input_stream(path) as fh:
        return json.loads(fh.read().decode())


def _read(spark: SparkSession, version: str, name: str, schema: dict) -> DataFrame:
    fields = T.StructType([*T.StructType.fromJson(schema).fields, T.StructField("failed", T.StringType())])
    return spark.read.schema(fields).parquet(f"{version}/{name}")


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the newest complete build."""
    version = latest_version(target)
    return _read(spark, version, name, _marker(version)["schemas"][name]).where(F.col("failed") == PUBLISHED).drop("failed")


def publish_clean_tables(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Build the clean tables under ``target`` and return, per table, its rows,
    repeats, orphans and published rows.

    A business, user, review or photo is kept once, tips that are equal in all
    columns too. Kept reviews, tips and photos whose business or user is null
    or unknown are orphans; they are set aside with the reference that failed.
    A run over the input of the newest build keeps that build.
    """
    spark = tables["business"].sparkSession
    contents = {n: _contents(tables[n]) for n in DATASETS}
    version = latest_version(target) if complete_versions(target) else None
    if version is None or _marker(version)["contents"] != contents:
        version = fs.next_version(target, VERSION_PREFIX)
        kept = one_per_key(tables)
        known = {"business_id": tables["business"].select("business_id").distinct(), "user_id": tables["users"].select("user_id").distinct()}
        for name in DATASETS:
            failed_reference(kept[name], known, REFERENCES.get(name, ())).write.partitionBy("failed").parquet(f"{version}/{name}")
        schemas = {n: tables[n].schema.jsonValue() for n in DATASETS}
        fs.write_text(f"{version}/{COMPLETE}", json.dumps({"contents": contents, "schemas": schemas}))
    schemas = _marker(version)["schemas"]
    published = F.count(F.when(F.col("failed") == PUBLISHED, 1))
    summary = None
    for name in DATASETS:
        rows_in = F.lit(int(contents[name][0])).cast("long")
        counted = _read(spark, version, name, schemas[name]).agg(F.count(F.lit(1)).alias("kept"), published.alias("published")).select(
            F.lit(name).alias("table"), rows_in.alias("rows_in"), (rows_in - F.col("kept")).alias("repeats"),
            (F.col("kept") - F.col("published")).alias("orphans"), "published")
        summary = counted if summary is None else summary.unionByName(counted)
    return summary


# ------------------------------------------------------- reference SQL
PUBLISH_CLEAN_TABLES_SQL = f"""
WITH b AS (SELECT DISTINCT business_id FROM business), u AS (SELECT DISTINCT user_id FROM users),
photo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY business_id DESC NULLS LAST,
    label DESC NULLS LAST, caption DESC NULLS LAST) AS _rn FROM photos) WHERE _rn = 1
), kept AS (
  SELECT 'business' AS "table", true AS fine FROM b
  UNION ALL SELECT 'users', true FROM u
  UNION ALL SELECT 'review', coalesce(business_id IN (FROM b) AND user_id IN (FROM u), false) FROM ({CURRENT_REVIEWS_SQL})
  UNION ALL SELECT 'tip', coalesce(business_id IN (FROM b) AND user_id IN (FROM u), false) FROM (SELECT DISTINCT * FROM tip)
  UNION ALL SELECT 'photos', coalesce(business_id IN (FROM b), false) FROM photo
), size AS (
  SELECT 'business' AS "table", count(*) AS rows_in FROM business UNION ALL SELECT 'users', count(*) FROM users
  UNION ALL SELECT 'review', count(*) FROM review UNION ALL SELECT 'tip', count(*) FROM tip
  UNION ALL SELECT 'photos', count(*) FROM photos
)
SELECT s."table", s.rows_in, s.rows_in - count(k.fine) AS repeats,
  count(*) FILTER (NOT k.fine) AS orphans, count(*) FILTER (k.fine) AS published
FROM size s LEFT JOIN kept k ON k."table" = s."table" GROUP BY s."table", s.rows_in
"""
