"""Intermediate tables in the shared work area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.session import run_dir

# Has Spark delete a query's shuffle files when the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work area and read again. A lost executor
    then costs no earlier work, and Spark knows the table's size, so that it
    broadcasts the table in a join only if that size allows it. The shuffle files
    behind it are of no more use then, and are freed at once."""
    path, conf = run_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
