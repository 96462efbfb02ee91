"""What changed from one export archive to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import compact_json
from revlens.sources.jsonl import CLASSIFIED_LINES_SQL, classify_lines
from revlens.sources.schemas import DECLARED

ID_OF = {"business": "business_id", "review": "review_id", "user": "user_id", "photos": "photo_id"}
KINDS = ("added", "removed", "changed", "unchanged")


def export_records(lines: DataFrame) -> DataFrame:
    """archive, dataset, id, record (JSON of the declared fields): each id once
    per archive, from its last line by member and line number."""
    loaded = classify_lines(lines, tuple(ID_OF)).where(F.col("status") == "loaded")
    identity = F.coalesce(*[F.col(f"record_{n}.{key}") for n, key in ID_OF.items()])
    record = F.coalesce(*[
        F.when(F.col("dataset") == n, compact_json(*[F.col(f"record_{n}.{f.name}") for f in DECLARED[n].fields])) for n in ID_OF])
    return loaded.select("archive", "dataset", identity.alias("id"), "member", "line_no", record.alias("record")).where(
        F.col("id").isNotNull()).groupBy("archive", "dataset", "id").agg(
        F.max(F.struct("member", "line_no", "record"))["record"].alias("record"))


def export_changes(lines: DataFrame, target: str) -> DataFrame:
    """Compare every archive with the one before it, by name, that has records
    of the same dataset: archive, dataset and how many ids were added, removed,
    changed or left unchanged.

    The records are written to ``target``, a new folder, partitioned by dataset
    and change: archive, id, and the record before and after. Each record is
    stacked once for its own archive and once for the next, so one aggregate
    compares all archives without joining them.
    """
    records = export_records(lines).checkpoint()
    ahead = F.lead("archive").over(Window.partitionBy("dataset").orderBy("archive"))
    following = records.select("dataset", "archive").distinct().select("dataset", "archive", ahead.alias("next")).where("next is not null")
    nothing = F.lit(None).cast("string")
    stacked = records.select("dataset", "archive", "id", nothing.alias("before"), F.col("record").alias("after")).unionByName(
        records.join(following, ["dataset", "archive"]).select(
            "dataset", F.col("next").alias("archive"), "id", F.col("record").alias("before"), nothing.alias("after")))
    change = (
        F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
        .when(F.col("before") != F.col("after"), "changed").otherwise("unchanged")
    )
    compared = stacked.groupBy("dataset", "archive", "id").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    schema = "archive string, id string, before string, after string, dataset string, change string"
    compared.select("archive", "id", "before", "after", "dataset", change.alias("change")).write.partitionBy("dataset", "change").parquet(target)
    return lines.sparkSession.read.schema(schema).parquet(target).groupBy("archive", "dataset").agg(
        *[F.count(F.when(F.col("change") == k, 1)).alias(k) for k in KINDS])


# ------------------------------------------------------- reference SQL
def _record_sql(dataset: str) -> str:
    kinds = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}
    fields = (f"'{f.name}': CAST(json_extract_string(line, '$.{f.name}') AS {kinds[f.dataType.simpleString()]})" for f in DECLARED[dataset].fields)
    return (f"SELECT archive, '{dataset}' AS dataset, member, line_no, json_extract_string(line, '$.{ID_OF[dataset]}') AS id, "
            f"CAST({{{', '.join(fields)}}} AS VARCHAR) AS record FROM c WHERE dataset = '{dataset}' AND status = 'loaded'")


EXPORT_CHANGES_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL}), r AS (
  SELECT * FROM ({" UNION ALL ".join(_record_sql(d) for d in ID_OF)}) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY archive, dataset, id ORDER BY member DESC, line_no DESC) = 1
), a AS (
  SELECT dataset, archive, lag(archive) OVER (PARTITION BY dataset ORDER BY archive) AS earlier
  FROM (SELECT DISTINCT dataset, archive FROM r)
), before AS (SELECT a.dataset, a.archive, r.id, r.record FROM a JOIN r ON r.dataset = a.dataset AND r.archive = a.earlier)
SELECT coalesce(r.archive, b.archive) AS archive, coalesce(r.dataset, b.dataset) AS dataset,
  count(*) FILTER (b.id IS NULL) AS added, count(*) FILTER (r.id IS NULL) AS removed,
  count(*) FILTER (r.record <> b.record) AS changed, count(*) FILTER (r.record = b.record) AS unchanged
FROM r FULL JOIN before b ON r.dataset = b.dataset AND r.archive = b.archive AND r.id = b.id
GROUP BY 1, 2
"""
