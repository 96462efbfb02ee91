"""Parsing JSON-lines records with a declared schema, keeping bad lines.

A line is *blank* when it is empty or white space only. A non-blank line is
*malformed* unless it is exactly one JSON object (surrounding white space and
carriage returns allowed); it then loads with all fields NULL. A well-formed
object whose declared field holds a value of another type (text for a
number, an integer beyond 64 bits) is a *type mismatch*: that field is NULL,
the others are kept. Both kinds are *corrupt*.

All parsing is Spark's JVM JSON reader: ``from_json`` with partial results,
plus a validating pass over ``[line]`` (``json_array_length``) that tells one
complete value from a value followed by more text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.names import dataset_name
from revlens.sources.schemas import DECLARED

CORRUPT = "_corrupt_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
            "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def is_one_object(line: Column) -> Column:
    """True when the line is exactly one JSON object in strict syntax."""
    syntax = T.StructType([T.StructField("_", T.StringType()), T.StructField(CORRUPT, T.StringType())])
    strict = F.from_json(line, syntax, _OPTIONS)[CORRUPT].isNull()

    # These count the values of a list without building them, but stop at its
    # end. Text that closes the list early hides the values put after it, so
    # it cannot give both counts.
    def values(after: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), line, F.lit(after)))

    starts = F.regexp_replace(line, r"^\s+", "").startswith("{")
    return F.coalesce(starts & strict & (values(",1]") == 2) & (values(",1,1]") == 3), F.lit(False))


def parse_record(line: Column, schema: T.StructType) -> Column:
    """A struct of the declared fields plus ``_malformed`` and ``_mismatch``."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    well_formed = is_one_object(line)
    # One guarded expression, so that Spark parses the line once for all fields.
    parsed = F.when(well_formed, F.from_json(line, with_corrupt, _OPTIONS))
    return F.struct(
        *[parsed[f.name].alias(f.name) for f in schema.fields],
        (~well_formed).alias("_malformed"),
        parsed[CORRUPT].isNotNull().alias("_mismatch"),
    )


def parse_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Non-blank lines with the declared fields, ``corrupt`` and ``reason``
    ('malformed', 'type_mismatch' or NULL); other columns are kept in front."""
    line = F.col(line_col)
    keep = [c for c in lines.columns]
    rec = parse_record(line, schema)
    parsed = lines.where(~is_blank(line)).select(*keep, rec.alias("_rec"))
    reason = (
        F.when(F.col("_rec._malformed"), F.lit("malformed"))
        .when(F.col("_rec._mismatch"), F.lit("type_mismatch"))
    )
    return parsed.select(
        *keep,
        *[F.col(f"_rec.{f.name}").alias(f.name) for f in schema.fields],
        reason.isNotNull().alias("corrupt"),
        reason.alias("reason"),
    )


def with_dataset(lines: DataFrame, member_col: str = "member") -> DataFrame:
    """Lines tagged with the dataset of their member file (NULL for others)."""
    return lines.withColumn("dataset", dataset_name(member_col))


def json_scan(lines: DataFrame, dataset: str = "review") -> DataFrame:
    """Parsed non-blank lines of one dataset's files: archive, member,
    line_no, the declared fields and ``corrupt``."""
    schema = DECLARED[dataset]
    mine = with_dataset(lines).where(F.col("dataset") == dataset).select("archive", "member", "line_no", "line")
    parsed = parse_lines(mine, schema)
    return parsed.select("archive", "member", "line_no", *[f.name for f in schema.fields], "corrupt")


def classify_lines(lines: DataFrame, datasets=tuple(DECLARED)) -> DataFrame:
    """Every line of the known datasets with its ``status``: 'blank',
    'loaded' or 'quarantined', the ``reason`` of a bad line and one struct
    column per dataset holding the parsed record (NULL for other datasets).

    One pass: each line is parsed only with its own dataset's schema.
    """
    tagged = with_dataset(lines).where(F.col("dataset").isin(*datasets))
    line = F.col("line")
    blank = is_blank(line)
    records = {name: parse_record(line, DECLARED[name]) for name in datasets}
    out = tagged.select("*", *[F.when((F.col("dataset") == n) & ~blank, r).alias(f"_r_{n}") for n, r in records.items()])
    malformed = F.coalesce(*[F.col(f"_r_{n}._malformed") for n in datasets])
    mismatch = F.coalesce(*[F.col(f"_r_{n}._mismatch") for n in datasets])
    reason = F.when(malformed, F.lit("malformed")).when(mismatch, F.lit("type_mismatch"))
    status = F.when(blank, F.lit("blank")).when(reason.isNotNull(), F.lit("quarantined")).otherwise(F.lit("loaded"))
    return out.select(
        *tagged.columns,
        status.alias("status"),
        reason.alias("reason"),
        *[
            F.col(f"_r_{n}").dropFields("_malformed", "_mismatch").alias(f"record_{n}")
            for n in datasets
        ],
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every corrupt non-blank line of the five datasets: archive, member,
    line_no, dataset, reason."""
    return classify_lines(lines).where(F.col("status") == "quarantined").select(
        "archive", "member", "line_no", "dataset", "reason"
    )


def ingest_counts(classified: DataFrame) -> DataFrame:
    """Per dataset: loaded, quarantined and blank lines."""
    return classified.groupBy("dataset").agg(
        F.count(F.when(F.col("status") == "loaded", 1)).alias("loaded"),
        F.count(F.when(F.col("status") == "quarantined", 1)).alias("quarantined"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
    )


# ------------------------------------------------------- reference SQL
# Plain SQL (DuckDB) over raw_lines stating how lines are classified; the
# tests compare the DataFrame plans above with it. A declared number field
# must hold a JSON number of its type; text fields take any JSON value.
def _mismatch_sql(dataset: str) -> str:
    checks = []
    for f in DECLARED[dataset].fields:
        kind = coalesce = f"coalesce(json_type(line, '$.{f.name}'), 'NULL')"
        value = f"json_extract_string(line, '$.{f.name}')"
        if f.dataType.simpleString() == "bigint":
            checks.append(f"NOT ({kind} = 'NULL' OR ({kind} IN ('BIGINT', 'UBIGINT') "
                          f"AND TRY_CAST({value} AS BIGINT) IS NOT NULL))")
        elif f.dataType.simpleString() == "double":
            checks.append(f"{coalesce} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')")
    return " OR ".join(checks) if checks else "false"


CLASSIFIED_LINES_SQL = """
WITH named AS (
  SELECT *, regexp_extract(member, '[^/]*$') AS _file FROM raw_lines
), tagged AS (
  SELECT archive, member, line_no, line, split_part(_file, '.', 1) AS dataset FROM named
  WHERE _file LIKE '%.json%' AND NOT starts_with(_file, '.') AND NOT starts_with(_file, '_')
), shaped AS (
  SELECT *,
    regexp_matches(line, '^[[:space:]]*$') AS _blank,
    CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS _object
  FROM tagged WHERE dataset IN ('business', 'review', 'tip', 'user', 'photos')
)
SELECT archive, member, line_no, line, dataset,
  CASE WHEN _blank THEN 'blank'
       WHEN NOT _object THEN 'quarantined'
       WHEN """ + " ".join(
    f"(dataset = '{d}' AND ({_mismatch_sql(d)})) OR" for d in DECLARED
) + """ false THEN 'quarantined'
       ELSE 'loaded' END AS status,
  CASE WHEN _blank THEN NULL WHEN NOT _object THEN 'malformed'
       WHEN """ + " ".join(f"(dataset = '{d}' AND ({_mismatch_sql(d)})) OR" for d in DECLARED) + """ false
       THEN 'type_mismatch' END AS reason
FROM shaped
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL})
SELECT archive, member, line_no, dataset, reason FROM c WHERE status = 'quarantined'
"""

INGEST_TYPED_TABLES_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL}),
names AS (SELECT unnest(['business', 'review', 'tip', 'user', 'photos']) AS dataset)
SELECT n.dataset,
  count(*) FILTER (WHERE c.status = 'loaded') AS loaded,
  count(*) FILTER (WHERE c.status = 'quarantined') AS quarantined,
  count(*) FILTER (WHERE c.status = 'blank') AS blank
FROM names n LEFT JOIN c ON c.dataset = n.dataset
GROUP BY n.dataset
"""

JSON_SCAN_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL})
SELECT archive, member, line_no,
  CASE WHEN reason IS DISTINCT FROM 'malformed' THEN json_extract_string(line, '$.review_id') END AS review_id,
  CASE WHEN reason IS DISTINCT FROM 'malformed' THEN json_extract_string(line, '$.business_id') END AS business_id,
  CASE WHEN reason IS DISTINCT FROM 'malformed' THEN json_extract_string(line, '$.user_id') END AS user_id,
  CASE WHEN reason IS DISTINCT FROM 'malformed' AND json_type(line, '$.stars') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(line, '$.stars') AS BIGINT) END AS stars,
  CASE WHEN reason IS DISTINCT FROM 'malformed' AND json_type(line, '$.useful') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(line, '$.useful') AS BIGINT) END AS useful,
  CASE WHEN reason IS DISTINCT FROM 'malformed' THEN json_extract_string(line, '$.date') END AS date,
  status = 'quarantined' AS corrupt
FROM c WHERE dataset = 'review' AND status <> 'blank'
"""

DATASET_NAME_SQL = """
WITH m AS (SELECT DISTINCT member FROM raw_lines), f AS (SELECT member, regexp_extract(member, '[^/]*$') AS _file FROM m)
SELECT member,
  _file LIKE '%.json%' AND NOT starts_with(_file, '.') AND NOT starts_with(_file, '_') AS is_dataset,
  CASE WHEN _file LIKE '%.json%' AND NOT starts_with(_file, '.') AND NOT starts_with(_file, '_')
       THEN split_part(_file, '.', 1) END AS dataset
FROM f
"""

MISSING_DATASETS_SQL = """
WITH f AS (SELECT DISTINCT archive, member, regexp_extract(member, '[^/]*$') AS _file FROM raw_lines),
present AS (
  SELECT DISTINCT archive, split_part(_file, '.', 1) AS dataset FROM f
  WHERE _file LIKE '%.json%' AND NOT starts_with(_file, '.') AND NOT starts_with(_file, '_')
),
wanted AS (
  SELECT DISTINCT archive, unnest(['business', 'review', 'tip', 'user', 'photos']) AS dataset FROM f
)
SELECT w.archive, w.dataset FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.archive = w.archive AND p.dataset = w.dataset)
"""
