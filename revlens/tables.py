"""Access to the stored Parquet tables of an export.

A folder holds one ``<name>.parquet`` per table. Reading is lazy: Catalyst
prunes columns and pushes filters into each scan, so a job reads only what it
uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import run_dir

DATASETS = ("business", "users", "review", "tip", "photos")


class Tables:
    """Lazily loaded tables of one folder; each table is read once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def load(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work area and read again, for results that
    several plans use: they are then computed once, and a lost executor costs
    no earlier work."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class MissingTablesError(FileNotFoundError):
    """Tables a job needs are absent from the folder."""


def require(tables: Tables, names) -> dict[str, DataFrame]:
    """The named tables, after checking that all exist; raises once, naming
    every missing table."""
    from revlens.sources import fs

    missing = [n for n in names if not fs.exists(f"{tables.folder}/{n}.parquet")]
    if missing:
        raise MissingTablesError(f"missing datasets in {tables.folder}: {', '.join(missing)}")
    return {n: tables[n] for n in names}
