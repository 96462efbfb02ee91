"""What finders of repeated passages share: selecting words by content, linking
neighbours in a sorted table, and comparing the words behind a link.

A document is named by a hash of its doc_id and text (``doc``), so that rows
that repeat count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.stored import stored
from revlens.llm.textcols import Words, text_slices

SHINGLE = 5


def keyed(docs: DataFrame) -> DataFrame:
    """doc, doc_id, text of every document that has both; repeats collapse
    where documents are joined, not here."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.where("doc_id is not null and text is not null").select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least value of some ``width`` neighbours."""
    if len(values) < width:
        return np.zeros(0, np.int64)

    def slide(x: np.ndarray, choose: np.ufunc) -> np.ndarray:
        span = 1
        while span * 2 <= width:
            x, span = choose(x[:-span], x[span:]), span * 2
        return choose(x[:len(x) - (width - span)], x[width - span:])

    least = slide(values, np.minimum)
    around = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(slide(np.concatenate([around, least, around]), np.maximum) == values)


def neighbour_links(rows: DataFrame) -> DataFrame:
    """a, a_place, b, b_place: each row of ``rows`` (value, doc, place) linked
    to the nearest row before it in sorted order that has the same value and
    another doc.

    The table is sorted by range over all columns, so that a value shared by
    very many documents spreads over tasks; each task links its own stretch,
    and the stretches' ends are linked in a table of two rows a task.
    """
    order = ["value", "doc", "place"]

    def link(value: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """For each row, the last row of the document before it, or -1."""
        n = np.arange(len(value))
        new_value = np.append(True, value[1:] != value[:-1])
        new_doc = new_value | np.append(True, doc[1:] != doc[:-1])
        before = np.maximum.accumulate(np.where(new_doc, n, 0)) - 1
        return np.where(before >= np.maximum.accumulate(np.where(new_value, n, 0)), before, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tail, head = TaskContext.get().partitionId(), np.zeros((3, 0), np.int64), True
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = np.stack([batch[c].to_numpy() for c in ("value", "doc", "place")])
            some = np.concatenate([tail, fresh], axis=1)
            before = link(some[0], some[1])
            at = np.flatnonzero(before >= 0)
            at = at[at >= tail.shape[1]]
            a, b = some[:, before[at]], some[:, at]
            ends = fresh[:, :1] if head else fresh[:, :0]
            yield _linked(np.full(len(at), -1), a, b)
            yield _linked(np.full(ends.shape[1], 2 * part), ends, ends)
            tail, head = some[:, [k for k in (before[-1], some.shape[1] - 1) if k >= 0]], False
        if not head:
            yield _linked(np.full(1, 2 * part + 1), tail[:, -1:], tail[:, -1:])

    made = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "edge long, value long, a long, a_place long, b long, b_place long"), "neighbour-links")
    ahead = Window.orderBy("edge")
    seams = made.where("edge >= 0").select(
        "value", F.lag("value").over(ahead).alias("before"), F.lag("a").over(ahead).alias("a"),
        F.lag("a_place").over(ahead).alias("a_place"), "b", "b_place", (F.col("edge") % 2).alias("side"))
    columns = ["a", "a_place", "b", "b_place"]
    return made.where("edge < 0").select(columns).unionByName(
        seams.where(
            (F.col("side") == 0) & (F.col("value") == F.col("before")) & (F.col("a") != F.col("b"))).select(columns))


def _linked(edge: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (edge.astype(np.int64), a[0], a[1], a[2], b[1], b[2])],
                                      names=["edge", "value", "a", "a_place", "b", "b_place"])


Regions = Callable[[np.ndarray, np.ndarray], list[tuple[int, int, int, int]]]
Matches = Callable[[np.ndarray, np.ndarray], list[tuple[int, int, int, int, float]]]
PASSAGES = ("doc_id long, start_word long, end_word long, other_doc_id long, other_start_word long, "
            "other_end_word long, similarity double")


def compare(docs: DataFrame, links: DataFrame, regions: Regions, matches: Matches) -> DataFrame:
    """The passages behind ``links``, with both documents' ids and the places
    in words (end exclusive).

    ``regions`` turns the linked places of two documents into stretches worth
    comparing: (from, to, other from, other to) in shingles. The shingle hashes
    of these stretches alone are fetched from the texts, and ``matches`` finds
    the passages in them: (from, to, other from, other to, similarity).
    """
    columns = ["a", "a_from", "a_to", "b", "b_from", "b_to"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(a, lo, hi, b, other_lo, other_hi)
                    for a, b, x, y in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["a_places"], batch["b_places"], strict=True)
                    for lo, hi, other_lo, other_hi in regions(x.values.to_numpy(), y.values.to_numpy())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 6, names=columns)

    both = F.collect_list(F.struct("a_place", "b_place"))
    stretches = stored(links.groupBy("a", "b").agg(both["a_place"].alias("a_places"), both["b_place"].alias("b_places")).mapInArrow(
        cut, ", ".join(f"{c} long" for c in columns)), "repeat-stretches")
    wanted = stored(stretches.selectExpr("a as doc", "a_from as low", "a_to as high").unionByName(
        stretches.selectExpr("b as doc", "b_from as low", "b_to as high")).groupBy("doc").agg(
        F.collect_set(F.struct("low", "high")).alias("places")).select("doc", "places.low", "places.high"), "repeat-wanted")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part["text"])
            # Half a hash tells the shingles of two stretches apart.
            hashes, rows = (words.shingle_hashes(SHINGLE) >> np.uint64(32)).astype(np.uint32).view(np.int32), []
            for i, (doc, doc_id, lows, highs) in enumerate(zip(*(part[c].to_pylist() for c in ("doc", "doc_id", "low", "high")), strict=True)):
                first, last = int(words.first[i]), int(words.first[i + 1]) - SHINGLE + 1
                rows += [(doc, doc_id, lo, hi, hashes[first + max(lo, 0):min(first + hi, last)]) for lo, hi in zip(lows, highs, strict=True)]
            fields = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in fields[:4]), pa.array(fields[4], pa.list_(pa.int32()))],
                                             names=["doc", "doc_id", "low", "high", "hashes"])

    fetched = stored(keyed(docs).join(wanted, "doc").dropDuplicates(["doc"]).select("doc", "doc_id", "text", "low", "high").mapInArrow(
        fetch, "doc long, doc_id long, low long, high long, hashes array<int>"), "repeat-words")

    def side(name: str) -> DataFrame:
        return fetched.select(F.col("doc").alias(name), F.col("low").alias(f"{name}_from"), F.col("high").alias(f"{name}_to"),
                              F.col("doc_id").alias(f"{name}_id"), F.col("hashes").alias(f"{name}_hashes"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, lo, x, b, other_lo, y in zip(*(batch[c] for c in ("a_id", "a_from", "a_hashes", "b_id", "b_from", "b_hashes")), strict=True):
                lo, other_lo = max(lo.as_py(), 0), max(other_lo.as_py(), 0)
                rows += [(a.as_py(), lo + s, lo + e + SHINGLE - 1, b.as_py(), other_lo + u, other_lo + v + SHINGLE - 1, similarity)
                         for s, e, u, v, similarity in matches(x.values.to_numpy(), y.values.to_numpy())]
            fields = list(zip(*rows, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in fields[:6]), pa.array(fields[6], pa.float64())],
                                             names=[f.split()[0] for f in PASSAGES.split(", ")])

    return stretches.join(side("a"), ["a", "a_from", "a_to"]).join(side("b"), ["b", "b_from", "b_to"]).where(
        "a_id <> b_id").mapInArrow(verify, PASSAGES).distinct()
