"""Connected components of links between near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_of(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """node, component (its least node) for every node named in ``links``
    (src, dst; directions, repeats and loops don't matter).

    Alternates two steps on the links themselves: every node hands its larger
    neighbours to the least node it knows, then every node keeps a link to that
    least node only. Chains halve each round, and the number of links never
    grows. Both steps aggregate by node before they join, so a node with very
    many links costs one row per task. Each round is checkpointed, and only
    the two numbers that tell whether anything changed reach the driver.
    """
    edges = links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where(
        "u > v").distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        # Larger neighbours of u go to the least of u's neighbours and u.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # u and its smaller neighbours go to the least of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))).where("u > v").distinct().checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    alone = links.where("src = dst").select(F.col("src").alias("u"), F.col("src").alias("v")).distinct()
    return edges.unionByName(roots).unionByName(alone).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
