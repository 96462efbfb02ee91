"""Graph algorithms on DataFrames of vertices and edges.

Both algorithms iterate joins and aggregates and cut the lineage after every
round with ``checkpoint()`` (reliable, in the shared checkpoint folder), so a
lost executor costs one round, never the whole computation. Only single
numbers (the count of changed labels, the largest rank change) reach the
driver to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def friendship_edges(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, directed edges) of the friendship graph.

    Vertices are the distinct user ids; an edge user -> friend exists for
    every listed friend that is a known user other than the user.
    """
    vertices = users.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    listed = users.select(F.col("user_id").alias("src"), F.explode("friends").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    ).distinct()
    known = listed.join(vertices.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return vertices, known.select("src", "dst")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """id, component (least id in its component), size.

    Minimum-label propagation over the undirected edges with pointer jumping
    (a vertex adopts the label of its label), which shortens long chains to a
    logarithmic number of rounds.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint()
    for _ in range(max_rounds):
        nbr = (
            both.join(labels.withColumnRenamed("id", "dst").withColumnRenamed("label", "nl"), "dst")
            .groupBy("src").agg(F.min("nl").alias("nl"))
        )
        step = labels.join(nbr.withColumnRenamed("src", "id"), "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = step.join(
            step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("id", F.least("label", F.coalesce("ll", "label")).alias("label"), F.col("label").alias("_was"))
        new = jumped.join(labels.withColumnRenamed("label", "old"), "id").select(
            "id", "label", (F.col("label") != F.col("old")).alias("_changed")
        ).checkpoint()
        changed = new.where("_changed").count()
        labels = new.select("id", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500, check_every: int = 5) -> DataFrame:
    """id, rank: the PageRank fixed point with uniform teleport; a vertex
    without out-edges spreads its rank evenly over all vertices. Ranks sum
    to 1. Iterates until the largest relative change falls below ``tol``.

    The dangling mass enters each round as a scalar subquery over the
    previous ranks, not as a join. Rounds know vertices by number and keep a
    vertex's links in one row, as ids would make up most of what a round moves.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank"))
    named = vertices.select(F.col("id").alias("name"), F.monotonically_increasing_id().alias("id")).checkpoint()
    numbered = edges.join(named.select(F.col("name").alias("src"), F.col("id").alias("from")), "src").join(
        named.select(F.col("name").alias("dst"), F.col("id").alias("to")), "dst")
    links = numbered.groupBy(F.col("from").alias("src")).agg(F.collect_list("to").alias("dsts")).checkpoint()
    out = named.join(links.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left").select(
        "id", F.coalesce("dangling", F.lit(True)).alias("dangling")
    )
    ranks = out.select("id", "dangling", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("delta")).checkpoint()
    for i in range(1, max_iter + 1):
        dangling_mass = ranks.where("dangling").select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (
            links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .select((F.col("rank") / F.size("dsts")).alias("part"), F.explode("dsts").alias("dst"))
            .groupBy("dst").agg(F.sum("part").alias("c"))
        )
        nxt = ranks.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", "dangling", "rank",
            ((1 - damping) / n + damping * (F.coalesce("c", F.lit(0.0)) + dangling_mass / n)).alias("new"),
        )
        ranks = nxt.select(
            "id", "dangling", F.col("new").alias("rank"),
            (F.abs(F.col("new") - F.col("rank")) / F.col("new")).alias("delta"),
        ).checkpoint()
        if i % check_every == 0 and ranks.agg(F.max("delta")).first()[0] < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_iter} rounds")
    return ranks.join(named, "id").select(F.col("name").alias("id"), "rank")
