"""Finding, checking and loading the datasets of an export.

Dataset files are recognised by their file name alone (see
``revlens.functions.names``); file contents are never read to build a catalog.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.names import dataset_name, is_dataset_file
from revlens.sources import fs
from revlens.sources.archive import latest_landing, read_landing
from revlens.sources.jsonl import parse_lines
from revlens.sources.schemas import DECLARED, REQUIRED
from revlens.tables import stored


class MissingDatasetsError(ValueError):
    """Required datasets are absent."""


def dataset_names(members: DataFrame, member_col: str = "member") -> DataFrame:
    """member, is_dataset, dataset for each distinct member path."""
    distinct = members.select(F.col(member_col).alias("member")).distinct()
    return distinct.select("member", is_dataset_file("member").alias("is_dataset"), dataset_name("member").alias("dataset"))


# From this many folders on, tasks list what lies below them.
MANY_FOLDERS = 64


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """path (relative to ``root``) and size_bytes of every file below it.

    The store is asked itself: Spark's own listing leaves out empty files and
    everything in folders whose names begin with '.' or '_'. Only the first
    levels are listed here, until there are folders enough to share out.
    """
    root = root.rstrip("/")
    found, folders = [], [""]
    while 0 < len(folders) < MANY_FOLDERS:
        below = []
        for folder in folders:
            files, inner = fs.entries(f"{root}/{folder}")
            found += [(folder + name, size) for name, size in files]
            below += [f"{folder}{name}/" for name in inner]
        folders = below

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                rows = [(folder + path, size) for path, size in fs.files_below(f"{root}/{folder}")]
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
                                                 names=["path", "size_bytes"])

    schema = "path string, size_bytes long"
    deeper = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(max(1, len(folders) // 8)).mapInArrow(listed, schema)
    return spark.createDataFrame(found, schema).unionByName(deeper)


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """dataset, path, size_bytes of every dataset file below ``root``."""
    files = list_files(spark, root)
    return files.where(is_dataset_file("path")).select(
        dataset_name("path").alias("dataset"), "path", "size_bytes"
    )


def missing_datasets(files: DataFrame, required: Sequence[str] = REQUIRED, fail: bool = False,
                     group_col: str = "archive", member_col: str = "member") -> DataFrame:
    """(archive, dataset) for each required dataset an archive lacks, by
    exact name. With ``fail`` the call raises, naming every missing pair."""
    groups = files.select(group_col).distinct()
    wanted = groups.select(group_col, F.explode(F.array(*[F.lit(r) for r in required])).alias("dataset"))
    present = files.select(group_col, dataset_name(member_col).alias("dataset")).where(
        F.col("dataset").isNotNull()
    ).distinct()
    missing = wanted.join(present, [group_col, "dataset"], "left_anti")
    if fail:
        # At most len(required) rows per archive reach the driver.
        found = missing.collect()
        if found:
            names = ", ".join(f"{r[0]}: {r[1]}" for r in found)
            raise MissingDatasetsError(f"missing datasets: {names}")
    return missing


def load_datasets(spark: SparkSession, landing_target: str, names: Sequence[str] = REQUIRED,
                  merge_shards: bool = True) -> dict[str, DataFrame]:
    """One DataFrame per requested dataset name from the latest completed
    landing, with the dataset's declared columns.

    Every landed file of exactly that name belongs to the table; without
    ``merge_shards`` several files of one name are an error. Missing names
    are all reported at once. Blank lines are skipped; corrupt lines stay as
    rows (NULL where a value could not be read). Each dataset is parsed once,
    into a stored table that all later plans read.
    """
    landing = latest_landing(landing_target)
    lines = read_landing(spark, landing)
    names = list(dict.fromkeys(names))
    unknown = [n for n in names if n not in DECLARED]
    if unknown:
        raise ValueError(f"no declared schema for: {', '.join(unknown)}")
    # One row per requested name that landed: a handful of rows.
    shards = {
        r["dataset"]: r["files"]
        for r in lines.where(F.col("dataset").isin(*names))
        .groupBy("dataset").agg(F.count_distinct("archive", "member").alias("files")).collect()
    }
    missing = [n for n in names if n not in shards]
    if missing:
        raise MissingDatasetsError(f"missing datasets: {', '.join(missing)}")
    split = [n for n in names if shards[n] > 1]
    if split and not merge_shards:
        raise ValueError(f"several files for one dataset: {', '.join(split)}; pass merge_shards=True")
    tables = {}
    for name in names:
        schema = DECLARED[name]
        mine = lines.where(F.col("dataset") == name).select("line")
        tables[name] = stored(parse_lines(mine, schema).select(*[f.name for f in schema.fields]), f"dataset-{name}")
    return tables


def _literal(path: str) -> str:
    """``path`` with the characters that Spark takes for patterns escaped."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _without_fields(kind: T.DataType) -> bool:
    if isinstance(kind, T.ArrayType):
        return _without_fields(kind.elementType)
    return isinstance(kind, T.StructType) and (not kind.fields or any(_without_fields(f.dataType) for f in kind.fields))


def _storable(table: DataFrame) -> DataFrame:
    """Columns that hold objects without any field, as JSON text: Parquet has
    no type for them."""
    return table.withColumns({f.name: F.to_json(f"`{f.name}`") for f in table.schema.fields if _without_fields(f.dataType)})


def load_json_folder(spark: SparkSession, folder: str, names: Sequence[str] = REQUIRED,
                     schemas: Mapping[str, T.StructType] | None = None,
                     renames: Mapping[str, Mapping[str, str]] | None = None, infer: bool = False) -> dict[str, DataFrame]:
    """One DataFrame per dataset name from the JSON-lines files below ``folder``.

    A file belongs to the dataset named before the first dot of its file name.
    Columns are those of ``schemas``, else the declared ones; for any other
    dataset, and with ``infer`` for all without an entry in ``schemas``, fields
    and types are inferred from its files. An inferred dataset still has every
    declared column; one that no line holds is null. ``renames`` tells, per
    dataset, which field of the files (key) a column (value) is read from, for
    exports that name a field differently; a field that no line holds is an
    error. Missing names are all reported at once. Each dataset is parsed once,
    into a stored table.
    """
    # Exactly the files found are read, wherever they lie. Empty ones hold no row.
    found: dict[str, list[str]] = {}
    for r in dataset_catalog(spark, folder).where(F.col("dataset").isin(*names)).collect():
        found.setdefault(r["dataset"], []).append(f"{folder.rstrip('/')}/{r['path']}")
    missing = [n for n in names if n not in found]
    if missing:
        raise MissingDatasetsError(f"missing datasets: {', '.join(missing)}")
    tables = {}
    for name in dict.fromkeys(names):
        column_of = dict((renames or {}).get(name, {}))
        schema = (schemas or {}).get(name, None if infer else DECLARED.get(name))
        if schema is None:
            table = _storable(spark.read.json([_literal(p) for p in found[name]]))
            renamed = {column_of.get(c, c) for c in table.columns}
            table = table.withColumns({f.name: F.lit(None).cast(f.dataType) for f in DECLARED.get(name, ()) if f.name not in renamed})
        else:
            field_of = {column: field for field, column in column_of.items()}
            written = T.StructType([T.StructField(field_of.get(f.name, f.name), f.dataType) for f in schema.fields])
            table = parse_lines(spark.read.text([_literal(p) for p in found[name]]).select(F.col("value").alias("line")), written).select(*written.names)
        table = stored(table, f"dataset-{name}")
        absent = [f for f in column_of if f not in table.columns or table.where(F.col(f).isNotNull()).isEmpty()]
        if absent:
            raise ValueError(f"no line of {name} has a field named {', '.join(absent)}")
        tables[name] = table.withColumnsRenamed(column_of)
    return tables


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """dataset, rows for loaded tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("dataset"), "rows") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
