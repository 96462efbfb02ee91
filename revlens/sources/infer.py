"""Typed tables from JSON lines of any dataset, with types worked out from the data.

One pass finds which kinds of values every field holds, at any depth; tasks
count kinds per field path, so that only field names and counts are shuffled.
The kinds are merged into one type per field, and a second pass reads each
dataset's lines with that type.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.names import dataset_name
from revlens.session import run_dir
from revlens.sources.jsonl import is_blank, is_one_object

# In a path, stands for the elements of an array.
ELEMENT = 0
_LONG = range(-(1 << 63), 1 << 63)
_WIDEST_DECIMAL = 38


class _Number(str):
    """A JSON number that keeps its digits."""


class _Whole(_Number):
    pass


def _reject(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _kind(value: object) -> str:
    if isinstance(value, _Whole):
        digits = value.lstrip("-")
        if len(digits) < 19 or len(digits) == 19 and int(value) in _LONG:
            return "bigint"
        return "decimal" if len(digits) <= _WIDEST_DECIMAL else "huge"
    if isinstance(value, _Number):
        return "double"
    return {bool: "boolean", dict: "struct", list: "array", str: "string"}.get(type(value), "null")


def _kinds(value: object, path: tuple, found: Counter) -> None:
    """Count the kind of every value at or below ``path``, once per value."""
    found[path, _kind(value)] += 1
    if isinstance(value, dict):
        for key, part in value.items():
            _kinds(part, (*path, key), found)
    elif isinstance(value, list):
        for part in value:
            _kinds(part, (*path, ELEMENT), found)


def field_kinds(lines: DataFrame) -> DataFrame:
    """dataset, path (a JSON list of field names; 0 stands for array elements),
    kind and n: how many values of each kind every field holds.

    ``lines`` has dataset and line. Only lines that are exactly one JSON object
    count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = json.JSONDecoder(parse_int=_Whole, parse_float=_Number, parse_constant=_reject)
        for batch in batches:
            found: dict[str, Counter] = {}
            for dataset, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = found.setdefault(dataset, Counter())
                _kinds(reader.decode(line), (), counts)
            rows = [(d, json.dumps(path), kind, n) for d, counts in found.items() for (path, kind), n in counts.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("dataset", "path", "kind", "n"), r, strict=True)) for r in rows], _KINDS)

    text = lines.where(is_one_object(F.col("line"))).select("dataset", F.trim("line").alias("line"))
    return text.mapInArrow(run, "dataset string, path string, kind string, n long").groupBy("dataset", "path", "kind").agg(
        F.sum("n").alias("n"))


_KINDS = pa.schema([("dataset", pa.string()), ("path", pa.string()), ("kind", pa.string()), ("n", pa.int64())])


def _merged(kinds: set[str]) -> str:
    """The one type for values of these kinds."""
    kinds = kinds - {"null"}
    if len(kinds) == 1 and "huge" not in kinds:
        return next(iter(kinds))
    if kinds and kinds <= {"bigint", "decimal", "huge"}:
        return "decimal"
    if kinds and kinds <= {"bigint", "decimal", "huge", "double"}:
        return "double"
    return "string"


def inferred_fields(kinds: DataFrame) -> DataFrame:
    """dataset, field, type, filled: the top-level fields of ``field_kinds``,
    each with its merged type and the number of lines where it has a value.

    Types are boolean, bigint, decimal (whole numbers of which some exceed 64
    bits), double, struct, array and string; string also stands for conflicting
    kinds and for fields that are always null.
    """
    path = F.from_json("path", "array<string>")
    # The kinds of one field are a handful.
    held = F.array_remove(F.collect_set("kind"), "null")
    size = F.size(held)

    def only(*allowed: str):
        return (size > 0) & (F.size(F.array_except(held, F.array(*map(F.lit, allowed)))) == 0)

    merged = (F.when(only("bigint"), "bigint").when(only("bigint", "decimal", "huge"), "decimal")
              .when(only("bigint", "decimal", "huge", "double"), "double").when(size == 1, held[0]).otherwise("string"))
    return kinds.where(F.size(path) == 1).groupBy("dataset", path[0].alias("field")).agg(
        merged.alias("type"), F.coalesce(F.sum(F.when(F.col("kind") != "null", F.col("n"))), F.lit(0)).cast("long").alias("filled"))


def _types(paths: Mapping[tuple, set[str]], at: tuple, below: Mapping[tuple, list]) -> T.DataType:
    """The Spark type of the values at a path. A decimal too wide for Spark, an
    object without fields and values of conflicting kinds are kept as text."""
    kind = _merged(paths.get(at, set()))
    if kind == "struct" and below.get(at):
        return T.StructType([T.StructField(key, _types(paths, (*at, key), below)) for key in sorted(below[at])])
    if kind == "array":
        return T.ArrayType(_types(paths, (*at, ELEMENT), below))
    if kind == "decimal" and "huge" not in paths[at]:
        return T.DecimalType(_WIDEST_DECIMAL, 0)
    return {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}.get(kind, T.StringType())


def inferred_schemas(kinds: DataFrame) -> dict[str, T.StructType]:
    """A schema with all fields, nested ones included, for every dataset. Only
    field names and their kinds reach the driver."""
    found: dict[str, dict[tuple, set[str]]] = {}
    for r in kinds.select("dataset", "path", "kind").collect():
        found.setdefault(r["dataset"], {}).setdefault(tuple(json.loads(r["path"])), set()).add(r["kind"])
    schemas = {}
    for dataset, paths in found.items():
        below: dict[tuple, list] = {}
        for path in paths:
            if path and path[-1] != ELEMENT:
                below.setdefault(path[:-1], []).append(path[-1])
        schema = _types(paths, (), below)
        schemas[dataset] = schema if isinstance(schema, T.StructType) else T.StructType()
    return schemas


def _distinct_names(kind: T.DataType) -> T.DataType:
    """The same type with a number added to names that differ only in case
    from an earlier one, since tables cannot hold both."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_distinct_names(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    taken, fields = {f.name.lower() for f in kind.fields}, []
    seen: set[str] = set()
    for f in kind.fields:
        name, n = f.name, 1
        while name.lower() in seen or n > 1 and name.lower() in taken:
            n += 1
            name = f"{f.name}_{n}"
        seen.add(name.lower())
        fields.append(T.StructField(name, _distinct_names(f.dataType)))
    return T.StructType(fields)


def load_typed(lines: DataFrame, schemas: Mapping[str, T.StructType] | None = None,
               kinds: DataFrame | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """({dataset: stored table}, lines set aside) for every dataset in ``lines``
    (archive, member, line_no, line).

    A dataset with an entry in ``schemas`` gets those fields and types; a value
    that does not fit is null there. All others get every field that occurs.
    The lines set aside are those that are not exactly one JSON object, with
    their origin. ``kinds`` passes on a stored result of ``field_kinds``.
    """
    spark, given = lines.sparkSession, dict(schemas or {})
    named = lines.withColumn("dataset", dataset_name("member")).where("dataset is not null")
    kinds = field_kinds(named) if kinds is None else kinds
    found = inferred_schemas(kinds) | given
    target, tables = run_dir(spark, "typed-datasets"), {}
    whole = is_one_object(F.col("line"))
    for number, (dataset, schema) in enumerate(sorted(found.items())):
        if schema.fields:
            table, path = _distinct_names(schema), f"{target}/tables/{number}"
            record = F.from_json("line", schema, {"mode": "PERMISSIVE"}).cast(table)
            named.where((F.col("dataset") == dataset) & whole).select(record.alias("record")).select("record.*").write.parquet(path)
            tables[dataset] = spark.read.schema(table).parquet(path)
    aside = named.where(~is_blank(F.col("line")) & ~whole)
    aside.select("archive", "member", "line_no", "dataset", "line").write.parquet(f"{target}/aside")
    return tables, spark.read.parquet(f"{target}/aside")


# ------------------------------------------------------- reference SQL
# Plain SQL (DuckDB) over raw_lines stating the fields of every dataset.
INFER_TYPED_DATASETS_SQL = r"""
WITH named AS (
  SELECT line, regexp_extract(member, '[^/]*$') AS _file FROM raw_lines
), objects AS (
  SELECT split_part(_file, '.', 1) AS dataset, line FROM named
  WHERE _file LIKE '%.json%' AND NOT starts_with(_file, '.') AND NOT starts_with(_file, '_')
    AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), fields AS (
  SELECT dataset, unnest(json_keys(line)) AS field, unnest(json_extract(line, '$.*')) AS value FROM objects
), kinds AS (
  SELECT dataset, field, CASE
    WHEN json_type(value) = 'NULL' THEN NULL
    WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE') THEN
      CASE WHEN regexp_matches(CAST(value AS VARCHAR), '[.eE]') THEN 'double'
           WHEN TRY_CAST(CAST(value AS VARCHAR) AS BIGINT) IS NULL THEN 'decimal' ELSE 'bigint' END
    ELSE json_type(value) END AS kind
  FROM fields
)
SELECT dataset, field, CASE
    WHEN count(DISTINCT kind) = 1 THEN CASE max(kind)
      WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' ELSE max(kind) END
    WHEN bool_and(kind IN ('bigint', 'decimal')) THEN 'decimal'
    WHEN bool_and(kind IN ('bigint', 'decimal', 'double')) THEN 'double'
    ELSE 'string' END AS type, count(kind) AS filled
FROM kinds GROUP BY dataset, field
"""
