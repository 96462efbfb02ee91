"""Erase members who ask for it from all stored datasets.

Every run writes the tables anew, without the erased members, and marks them
complete last. Readers take the newest complete version, so they see either all
old tables or all new ones.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources import fs

TABLES = ("users", "review", "tip", "review_texts")
VERSION_PREFIX = "version="
COMPLETE = "_COMPLETE"


def _without_friends(users: DataFrame, erased: DataFrame) -> DataFrame:
    """``users`` with erased ids taken out of their friends lists, and
    ``_changed``. Only lists that hold such an id are rebuilt; the rest of a
    list keeps its order, and an emptied list stays a list."""
    listed = F.coalesce(F.size("friends") > 0, F.lit(False))
    friends = users.where(listed).select("friends").distinct()
    gone = friends.select("friends", F.explode("friends").alias("user_id")).join(erased, "user_id").groupBy("friends").agg(
        F.collect_set("user_id").alias("_gone"))
    kept = F.filter("friends", lambda f: ~F.coalesce(F.array_contains("_gone", f), F.lit(False)))
    rest = {c: F.when(F.col("_gone").isNotNull(), kept).otherwise(F.col(c)).alias(c) if c == "friends" else F.col(c) for c in users.columns}
    rebuilt = users.where(listed).join(gone, "friends", "left").select(*rest.values(), F.col("_gone").isNotNull().alias("_changed"))
    return rebuilt.unionByName(users.where(~listed).withColumn("_changed", F.lit(False)))


def erase_members(tables: Mapping[str, DataFrame], requests: DataFrame, target: str) -> DataFrame:
    """Write ``tables`` (users, review, tip, review_texts) without the members
    in ``requests`` (user_id) as a new version under ``target`` and return, per
    table, rows_in, removed, changed and rows_out.

    Ids match exactly. A review goes with all its copies and edits, as some of
    them may lack the member's id. ``changed`` counts remaining members whose
    friends list lost an id. The same requests again change nothing.
    """
    spark = requests.sparkSession
    erased = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    theirs = tables["review"].join(erased, "user_id", "left_semi").select("review_id").distinct()
    kept = {name: tables[name].join(erased, "user_id", "left_anti") for name in TABLES if name != "review"}
    kept["review"] = tables["review"].join(theirs, "review_id", "left_anti")
    kept["users"] = _without_friends(kept["users"], erased)
    version, rows = fs.next_version(target, VERSION_PREFIX), []
    for name in TABLES:
        seen = Observation()
        changed = F.col("_changed") if name == "users" else F.lit(False)
        out = kept[name].observe(seen, F.count(F.lit(1)).alias("rows"), F.count(F.when(changed, 1)).alias("changed"))
        out.select(*tables[name].columns).write.parquet(f"{version}/{name}")
        rows_in, found = tables[name].count(), seen.get
        rows.append((name, rows_in, rows_in - found["rows"], found["changed"], found["rows"]))
    fs.write_text(f"{version}/{COMPLETE}", json.dumps({name: tables[name].schema.jsonValue() for name in TABLES}))
    return spark.createDataFrame(rows, "table string, rows_in long, removed long, changed long, rows_out long")


def stored_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the newest complete version."""
    versions = [d for d in fs.subdirs(target) if d.startswith(VERSION_PREFIX) and fs.exists(f"{target}/{d}/{COMPLETE}")]
    if not versions:
        raise FileNotFoundError(f"no complete version under {target}")
    store, path = fs.resolve(f"{target}/{versions[-1]}/{COMPLETE}")
    with store.open_input_stream(path) as marker:
        schemas = json.loads(marker.read().decode())
    return {name: spark.read.schema(T.StructType.fromJson(schema)).parquet(f"{target}/{versions[-1]}/{name}") for name, schema in schemas.items()}
