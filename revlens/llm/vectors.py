"""Nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector of the table is then filed
in its leaf. A query walks the tree best bin first: a priority queue holds the
branches not yet taken, nearest first, and the walk goes on from leaf to leaf.
How many leaves it visits is calibrated on the sample, where they are widened
until the wanted recall is reached.

Leaves are stored in blocks of bounded size, and so are the queries that visit
a leaf. A leaf that holds a third of all vectors is many blocks, worked on by
many tasks; each block pair returns only the best few of every query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.stored import stored

BLOCK_ROWS = 4096
QUERY_ROWS = 512


@dataclass
class ClusterTree:
    """children[n] and centres[n] of every inner node; a child c >= 0 is a
    node, and c < 0 is the leaf numbered -c - 1."""

    children: list[np.ndarray] = field(default_factory=list)
    centres: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, unit: np.ndarray, branches: int = 8, leaf_rows: int = 96, seed: int = 11) -> ClusterTree:
        tree, rng = cls(), np.random.default_rng(seed)
        tree._split(unit, branches, leaf_rows, rng, True)
        return tree

    def _split(self, rows: np.ndarray, branches: int, leaf_rows: int, rng: np.random.Generator, top: bool = False) -> int:
        if len(rows) > leaf_rows:
            centres = np.unique(rows[rng.choice(len(rows), branches, replace=False)], axis=0)
            for _ in range(8):
                near = (rows @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
                kept = np.unique(near)
                centres = np.stack([rows[near == c].mean(0) for c in kept])
            near = (rows @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            groups = [near == c for c in range(len(centres))]
            filled = [g.any() for g in groups]
            if sum(filled) > 1:
                node = len(self.children)
                self.children.append(np.zeros(0, np.int64))
                self.centres.append(centres[filled])
                self.children[node] = np.array(
                    [self._split(rows[g], branches, leaf_rows, rng) for g, f in zip(groups, filled, strict=True) if f])
                return node
        self.leaves += 1
        if top:
            self.children, self.centres = [np.array([-1])], [np.zeros((1, rows.shape[1]))]
            return 0
        return -self.leaves

    def _distances(self, node: int, unit: np.ndarray) -> np.ndarray:
        centres = self.centres[node]
        return (centres ** 2).sum(1) - 2 * unit @ centres.T

    def leaf_of(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest branch on every level."""
        at = np.zeros(len(unit), np.int64)
        while len(inner := np.unique(at[at >= 0])):
            for node in inner:
                rows = np.flatnonzero(at == node)
                at[rows] = self.children[node][self._distances(node, unit[rows]).argmin(1)]
        return -at - 1

    def walk(self, unit: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
            else:
                for d, child in zip(self._distances(node, unit).tolist(), self.children[node].tolist(), strict=True):
                    heapq.heappush(queue, (d, child))


def calibrate(tree: ClusterTree, unit: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """Leaf visits that find ``recall`` of the true ``k`` nearest neighbours
    of sample vectors within the sample."""
    asked = np.linspace(0, len(unit) - 1, min(queries, len(unit))).astype(np.int64)
    score = unit[asked] @ unit.T
    score[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-score, axis=1, kind="stable")[:, :min(k, len(unit) - 1)]
    if not true.size:
        return 1
    leaf, needed = tree.leaf_of(unit), []
    for q, found in zip(asked, true, strict=True):
        rank = np.zeros(tree.leaves, np.int64)
        rank[list(tree.walk(unit[q]))] = np.arange(tree.leaves)
        needed.append(rank[leaf[found]] + 1)
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, usable: np.ndarray, rough: np.ndarray, k: int):
    """The k best of one block for one query: rough scores choose all rows that
    can be among them, exact ones decide, and equal scores go by id."""
    rough = np.where(usable, rough, -np.inf)
    floor = -np.inf if len(rough) <= k else np.partition(rough, len(rough) - k)[len(rough) - k]
    near = np.flatnonzero((rough >= floor - 1e-9) & usable)
    some = rows[near]
    score = (some * query).sum(axis=1) / (np.sqrt((some * some).sum(axis=1)) * np.sqrt((query * query).sum()))
    order = np.lexsort((ids[near], -score))[:k]
    return near[order], score[order]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.99, sample_rows: int = 20_000) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` rows of largest cosine
    found for every row of ``vectors`` (vec_id, embedding) where ``is_query``
    holds, among all rows but itself; ties go to the smaller vec_id.

    The tree is fitted and calibrated on about ``sample_rows`` vectors; every
    row is indexed. Vectors that are null, zero, hold null or non-finite
    components, or differ in length from most others take no part, nor do rows
    without a vec_id. Repeated rows are rows of their own, as candidates and as
    queries. An empty table gives no rows and other columns play no part unless
    ``is_query`` uses them.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    e = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), e.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").collect()
    if not widths:
        return spark.createDataFrame([], schema)
    width, total = widths[0]
    rows = rows.where(F.size("embedding") == width)
    share = int(min(1.0, sample_rows / total) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64(F.lit("tree"), "vec_id"), F.lit(1 << 30)) < F.lit(share + 1)).select("embedding").limit(2 * sample_rows).toArrow()
    if not len(sample):
        sample = rows.select("embedding").limit(sample_rows).toArrow()
    unit = _unit(_matrix(sample.column(0).combine_chunks(), width))
    tree = ClusterTree.fit(unit)
    visits = calibrate(tree, unit, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(_unit(_matrix(batch["embedding"], width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    filed = stored(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        file, "vec_id long, embedding array<double>, asks boolean, row long, leaf long"), "vectors")
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, leaves = [], []
            for i, query in enumerate(_unit(_matrix(batch["embedding"], width))):
                seen = 0
                for n, leaf in enumerate(shared.value.walk(query)):
                    if n >= visits and seen > k:
                        break
                    seen += sizes.get(leaf, 0)
                    at.append(i)
                    leaves.append(leaf)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(at, pa.int64())) for c in ("vec_id", "embedding", "row")), pa.array(leaves, pa.int64())],
                names=["vec_id", "embedding", "row", "leaf"])

    visiting = stored(filed.where("asks").select("vec_id", "embedding", "row").mapInArrow(
        visit, "vec_id long, embedding array<double>, row long, leaf long"), "vector-queries")
    asked = {r["leaf"]: r["count"] for r in visiting.groupBy("leaf").count().collect()}

    def blocks(part: DataFrame, counts: dict[int, int], size: int, prefix: str) -> DataFrame:
        """One row per leaf and block of about ``size`` rows."""
        split = {leaf: -(-n // size) for leaf, n in counts.items() if n > size}
        parts = F.lit(1)
        if split:
            parts = F.coalesce(F.create_map(*(F.lit(x) for pair in split.items() for x in pair))[F.col("leaf")], F.lit(1))
        return part.groupBy("leaf", F.pmod(F.xxhash64("row"), parts).alias(f"{prefix}_block")).agg(
            *(F.collect_list(F.struct("vec_id", "row", "embedding"))[c].alias(f"{prefix}_{c}") for c in ("vec_id", "row", "embedding")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, row, q_ids, q_row = (batch[c][i].values.to_numpy() for c in ("v_vec_id", "v_row", "q_vec_id", "q_row"))
                rows, queries = (_matrix(batch[c][i].values, width) for c in ("v_embedding", "q_embedding"))
                rough = _unit(queries) @ _unit(rows).T
                found = [_best(q, rows, ids, row != own, line, k) for q, own, line in zip(queries, q_row, rough, strict=True)]
                n = [len(at) for at, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(q_ids, n)), pa.array(np.repeat(q_row, n)), pa.array(ids[np.concatenate([at for at, _ in found])]),
                    pa.array(np.concatenate([s for _, s in found])),
                ], names=["query_id", "row", "vec_id", "score"])

    pairs = blocks(visiting, asked, QUERY_ROWS, "q").join(blocks(filed, sizes, BLOCK_ROWS, "v").hint("merge"), "leaf").drop("leaf", "q_block", "v_block")
    best = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(compare, "query_id long, row long, vec_id long, score double").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
