"""Full-text search over reviews with a stored inverted index.

The index has one row per word and text, which it knows by number: ids would
take more room than the words. It is sorted by word over all tasks,
so that even the most common word is spread, and a search reads only the parts
of the files that can hold its words.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.plans.quality import CURRENT_REVIEWS_SQL

_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def words_of(text: str) -> list[str]:
    """The words of a text: runs of letters, marks and digits, whatever the
    case and Unicode form."""
    return _WORD.findall(unicodedata.normalize("NFC", text).lower())


def build_index(texts: DataFrame, path: str) -> None:
    """Index ``texts`` (review_id, text; null texts don't count) in the new
    folder ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(words_of(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([c.total() for c in found], pa.int64()),
                pa.array([list(c.items()) for c in found], pa.map_(pa.string(), pa.int64()))], names=["review_id", "length", "words"])

    counted = texts.where(F.col("text").isNotNull()).select("review_id", "text").mapInArrow(
        run, "review_id string, length long, words map<string, long>")
    counted.withColumn("number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{path}/texts")
    counted = texts.sparkSession.read.parquet(f"{path}/texts")
    postings = counted.select("number", "length", F.explode("words").alias("word", "times"))
    postings.repartitionByRange("word", "number").sortWithinPartitions("word", "number").write.option(
        "compression", "zstd").parquet(f"{path}/postings")
    counted.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, phrases: Sequence[str], k: int = 20) -> DataFrame:
    """phrase, rank, review_id, score: the ``k`` texts that match each phrase
    best, from the index at ``path`` alone.

    The score adds up over the phrase's words: a word counts more the rarer it
    is, the more often a text uses it (less and less so), and the shorter the
    text. Equal scores are ranked by review_id.
    """
    asked = [(p, w) for p in dict.fromkeys(phrases) for w in dict.fromkeys(words_of(p))]
    n, mean = spark.read.parquet(f"{path}/totals").first()
    hits = spark.read.parquet(f"{path}/postings").where(F.col("word").isin([w for _, w in asked]))
    rarity = {r["word"]: r["d"] for r in hits.groupBy("word").agg(F.count(F.lit(1)).alias("d")).collect()}
    terms = spark.createDataFrame([(p, w, rarity[w]) for p, w in asked if w in rarity], "phrase string, word string, d long")
    weight = F.log1p((n - F.col("d") + 0.5) / (F.col("d") + 0.5))
    part = weight * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(float(mean or 1)))
    scored = hits.join(F.broadcast(terms), "word").groupBy("phrase", "number").agg(F.round(F.sum(part), 6).alias("score"))
    # Only texts that can be among the best, ties included, need their ids.
    high = scored.withColumn("place", F.rank().over(Window.partitionBy("phrase").orderBy(F.desc("score")))).where(F.col("place") <= k)
    scored = high.join(spark.read.parquet(f"{path}/texts").select("number", "review_id"), "number")
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "review_id")
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select("phrase", "rank", "review_id", "score")


# ------------------------------------------------------- reference SQL
def search_reviews_sql(phrases: Sequence[str], k: int = 20) -> str:
    """The same matches from all current reviews, without an index (DuckDB)."""
    listed = ", ".join("('" + p.replace("'", "''") + "')" for p in phrases)
    words = r"regexp_extract_all(lower(nfc_normalize({})), '[\p{{L}}\p{{M}}\p{{Nd}}]+')"
    return f"""
WITH t AS (SELECT review_id, {words.format('text')} AS words FROM ({CURRENT_REVIEWS_SQL}) WHERE text IS NOT NULL),
totals AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM t),
p AS (SELECT DISTINCT phrase, unnest({words.format('phrase')}) AS word FROM (VALUES {listed}) v(phrase)),
f AS (SELECT review_id, len(words) AS length, unnest(words) AS word FROM t),
c AS (SELECT review_id, length, word, count(*) AS times FROM f WHERE word IN (SELECT word FROM p) GROUP BY ALL),
d AS (SELECT word, count(*) AS d FROM c GROUP BY word),
s AS (
  SELECT phrase, review_id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM p JOIN c USING (word) JOIN d USING (word) CROSS JOIN totals GROUP BY phrase, review_id
), r AS (SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id) AS INT) AS rank, review_id, score FROM s)
SELECT * FROM r WHERE rank <= {k}
"""
