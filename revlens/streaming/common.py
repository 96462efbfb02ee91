"""Shared pieces of the streaming jobs: table streams and exactly-once
per-batch commits for ``foreachBatch`` sinks.

A micro-batch may run again after a failure or restart. Each batch writes
into ``<base>/batch=<id>/attempt=<uuid>/`` and finishes with a ``_DONE``
marker; a batch that already has a finished attempt is skipped, and readers
take exactly one finished attempt per batch. Nothing is overwritten or
deleted, so a half-written attempt is simply never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from revlens.sources import fs

DONE = "_DONE"


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of ``<folder>/<name>.parquet`` as a stream: of all its part
    files, later ones included, where the table is a folder."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:020d}"


def finished_attempt(base: str, batch_id: int) -> str | None:
    bdir = _batch_dir(base, batch_id)
    for attempt in fs.subdirs(bdir):
        if fs.exists(f"{bdir}/{attempt}/{DONE}"):
            return f"{bdir}/{attempt}"
    return None


def new_attempt(base: str, batch_id: int) -> str:
    return f"{_batch_dir(base, batch_id)}/attempt={uuid.uuid4().hex}"


def finish(attempt: str) -> None:
    fs.write_text(f"{attempt}/{DONE}", "")


def newest_attempts(base: str) -> Iterator[tuple[int, str]]:
    """(batch id, folder) of one finished attempt per committed batch, newest
    first. Folders are looked into as the caller goes on, so one that stops
    early never touches the older batches."""
    for name in sorted(fs.subdirs(base), reverse=True):
        if name.startswith("batch="):
            batch_id = int(name.split("=", 1)[1])
            found = finished_attempt(base, batch_id)
            if found:
                yield batch_id, found


def read_committed(spark: SparkSession, base: str, part: str, schema) -> DataFrame:
    """Rows of ``part`` across all committed batches (empty if none)."""
    paths = [f"{a}/{part}" for _, a in newest_attempts(base) if fs.exists(f"{a}/{part}")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
