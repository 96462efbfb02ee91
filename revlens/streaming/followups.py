"""Tips followed by a review of the same member within a week, live.

Two streams are joined on the member and on the week, so that a very active
member's rows are spread over the state of many tasks. A tip waits in its own week
and in the next; reviews, of which there are many more, are moved and kept once.
Watermarks tell how long a row must wait for its partner: once the allowed
disorder rules out a match, Spark forgets it. Repeated deliveries are dropped
before the join, again only as long as they can still come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.dates import timestamp_of_text

WEEK = 7 * 86400
# By default no row comes too late, so every row is kept.
ANY_DISORDER = "36500 days"


def followups(tips: DataFrame, reviews: DataFrame, disorder: str = ANY_DISORDER) -> DataFrame:
    """user_id, tip_business_id, tipped_at, review_id, reviewed_at for every
    review written at the time of a tip of the same member or up to seven days
    later. Works on streams and on stored tables alike; rows of a stream may
    come up to ``disorder`` later than newer ones."""
    def dated(rows: DataFrame, name: str, *columns) -> DataFrame:
        found = rows.select("user_id", *columns, timestamp_of_text("date").alias(name)).where(
            F.col("user_id").isNotNull() & F.col(name).isNotNull())
        return found.withWatermark(name, disorder).dropDuplicates(found.columns)

    def week(time: str) -> Column:
        # An int, so that Spark refuses state in which reviews wait in two weeks, with long keys.
        return F.floor(F.unix_seconds(time) / WEEK).cast("int")

    tipped = dated(tips, "tipped_at", F.col("business_id").alias("tip_business_id")).withColumn(
        "in_week", F.explode(F.array(week("tipped_at"), week("tipped_at") + 1)))
    reviewed = dated(reviews, "reviewed_at", "review_id").withColumnRenamed("user_id", "reviewer").withColumn("week", week("reviewed_at"))
    return tipped.join(reviewed, F.expr("""
        user_id = reviewer AND in_week = week AND reviewed_at >= tipped_at AND reviewed_at <= tipped_at + INTERVAL 7 DAYS
    """)).select("user_id", "tip_business_id", "tipped_at", "review_id", "reviewed_at")


def start(tips: DataFrame, reviews: DataFrame, output: str, checkpoint: str, available_now: bool = True,
          disorder: str = ANY_DISORDER) -> StreamingQuery:
    """Append matches to Parquet at ``output``; a stopped query resumes from its
    checkpoint without losing or repeating a row."""
    writer = followups(tips, reviews, disorder).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)
