"""Streaming jobs run to the end of their input: each reads a stored table
as a stream, keeps its state and output under the work area, drains the
input (``availableNow``) and returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import run_dir
from revlens.plans.changes import UPSERT_BUSINESS_UPDATES_SQL
from revlens.streaming import cities, daily, dedupe, followups, landing, totals
from revlens.sources.jsonl import INGEST_TYPED_TABLES_SQL
from revlens.streaming.common import table_stream


def stream_dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each review once, as first delivered, from the review feed read as a stream."""
    base = run_dir(spark, "stream-dedupe")
    q = dedupe.start(table_stream(spark, folder, "review"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_business_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Per-business review totals kept as the review feed streams in."""
    base = run_dir(spark, "stream-totals")
    q = totals.start(table_stream(spark, folder, "review"), f"{base}/tables", f"{base}/checkpoint")
    q.awaitTermination()
    return totals.totals_table(spark, f"{base}/tables")


def stream_review_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and stars per business and day, counting rows up to 48 hours late."""
    base = run_dir(spark, "stream-daily")
    q = daily.start(table_stream(spark, folder, "review"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return daily.final_counts(spark, f"{base}/out", f"{base}/checkpoint")


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dataset loaded, quarantined and blank lines of a streamed line ingest."""
    base = run_dir(spark, "stream-landing")
    q = landing.start(table_stream(spark, folder, "raw_lines"), f"{base}/tables", f"{base}/checkpoint")
    q.awaitTermination()
    return landing.counts(spark, f"{base}/tables")


def stream_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses and stored review counters per city, kept while changes stream in."""
    base = run_dir(spark, "stream-cities")
    business = spark.read.parquet(f"{folder.rstrip('/')}/business.parquet")
    q = cities.start(business, table_stream(spark, folder, "business_updates"), f"{base}/tables", f"{base}/checkpoint")
    q.awaitTermination()
    return cities.city_report(spark, f"{base}/tables")


def stream_tip_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Tips followed within a week by a review from the same member, from both
    feeds read as streams."""
    base = run_dir(spark, "stream-followups")
    q = followups.start(table_stream(spark, folder, "tip"), table_stream(spark, folder, "review"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


# ------------------------------------------------------- reference SQL
# Plain SQL (DuckDB) over the stored tables stating each job's final table
# once its input is drained; the tests compare the streams with it.
STREAM_DEDUPE_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY ingested_at ASC, useful ASC NULLS FIRST, text ASC NULLS FIRST, user_id ASC NULLS FIRST,
             business_id ASC NULLS FIRST, stars ASC NULLS FIRST, funny ASC NULLS FIRST,
             cool ASC NULLS FIRST, date ASC NULLS FIRST) AS _rn
  FROM review)
WHERE _rn = 1
"""

STREAM_BUSINESS_TOTALS_UPSERT_SQL = """
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY ingested_at DESC, useful DESC NULLS LAST, text DESC NULLS LAST,
               user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST,
               funny DESC NULLS LAST, cool DESC NULLS LAST, date DESC NULLS LAST) AS _rn
    FROM review) WHERE _rn = 1
)
SELECT business_id, count(*) AS reviews, CAST(sum(stars) AS BIGINT) AS stars_sum,
       CAST(sum(useful) AS BIGINT) AS useful_sum
FROM c WHERE business_id IS NOT NULL
GROUP BY business_id
"""

STREAM_REVIEW_DAILY_COUNTS_SQL = """
WITH v AS (
  SELECT review_id, business_id, stars, ingested_at, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS event_time
  FROM review
  WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
), c AS (
  SELECT * FROM v
  WHERE event_time IS NOT NULL AND business_id IS NOT NULL
    AND ingested_at <= event_time + INTERVAL 48 HOUR
), f AS (
  SELECT * FROM (
    SELECT business_id, strftime(event_time, '%Y-%m-%d') AS day, review_id, stars,
      row_number() OVER (PARTITION BY business_id, strftime(event_time, '%Y-%m-%d'), review_id
                         ORDER BY ingested_at, stars DESC NULLS LAST) AS _rn
    FROM c) WHERE _rn = 1
)
SELECT business_id, day, count(*) AS reviews, CAST(sum(stars) AS BIGINT) AS stars_sum
FROM f GROUP BY business_id, day
"""

STREAM_LANDING_INGEST_SQL = INGEST_TYPED_TABLES_SQL

STREAM_CITY_REPORT_SQL = cities.city_report_sql(UPSERT_BUSINESS_UPDATES_SQL)

_DATED = """regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

STREAM_TIP_FOLLOWUPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT user_id, business_id AS tip_business_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS tipped_at
  FROM tip WHERE user_id IS NOT NULL AND {_DATED}
), r AS (
  SELECT DISTINCT user_id, review_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS reviewed_at
  FROM review WHERE user_id IS NOT NULL AND {_DATED}
)
SELECT t.user_id, tip_business_id, tipped_at, review_id, reviewed_at
FROM t JOIN r ON t.user_id = r.user_id AND reviewed_at BETWEEN tipped_at AND tipped_at + INTERVAL 168 HOURS
"""
