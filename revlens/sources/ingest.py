"""Whole ingest: landed JSON lines of the five datasets into typed tables.

Each run writes a new immutable version ``target/version=<number>-<id>/``:

* ``lines/``        every line with its status (loaded, quarantined, blank),
                    partitioned by dataset -- the one parsing pass;
* ``tables/<name>`` one typed table per dataset with its declared columns;
* ``quarantine/``   the bad lines with archive, member, line_no, line, reason;
* ``_COMPLETE``     written last, after every table.

Readers take the newest complete version, so a rerun replaces the visible
tables without deleting anything and a failed run is never seen.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources import fs
from revlens.sources.jsonl import classify_lines, ingest_counts
from revlens.sources.schemas import DECLARED

VERSION_PREFIX = "version="
COMPLETE = "_COMPLETE"


def complete_versions(target: str) -> list[str]:
    return [d for d in fs.subdirs(target) if d.startswith(VERSION_PREFIX) and fs.exists(f"{target}/{d}/{COMPLETE}")]


def latest_version(target: str) -> str:
    versions = complete_versions(target)
    if not versions:
        raise FileNotFoundError(f"no complete ingest under {target}")
    return f"{target.rstrip('/')}/{versions[-1]}"


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A typed table of the newest complete ingest."""
    return spark.read.schema(DECLARED[name]).parquet(f"{latest_version(target)}/tables/{name}")


def all_datasets_counts(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Counts for every declared dataset, zeros where no line arrived."""
    names = spark.createDataFrame([(n,) for n in DECLARED], "dataset string")
    return names.join(counts, "dataset", "left").select(
        "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("loaded", "quarantined", "blank")],
    )


def ingest_typed_tables(lines: DataFrame, target: str) -> tuple[str, DataFrame]:
    """Parse ``lines`` (archive, member, line_no, line) into a new version of
    typed tables under ``target``; return (version folder, per-dataset
    loaded/quarantined/blank counts)."""
    spark = lines.sparkSession
    version = fs.next_version(target, VERSION_PREFIX)
    classify_lines(lines).write.partitionBy("dataset").parquet(f"{version}/lines")
    staged = spark.read.parquet(f"{version}/lines")
    for name, schema in DECLARED.items():
        (
            staged.where((F.col("dataset") == name) & (F.col("status") == "loaded"))
            .select(*[F.col(f"record_{name}.{f.name}").alias(f.name) for f in schema.fields])
            .write.parquet(f"{version}/tables/{name}")
        )
    (
        staged.where(F.col("status") == "quarantined")
        .select("archive", "member", "line_no", "dataset", "reason", "line")
        .write.parquet(f"{version}/quarantine")
    )
    fs.write_text(f"{version}/{COMPLETE}", "")
    return version, all_datasets_counts(spark, ingest_counts(staged))
