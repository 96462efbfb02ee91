"""Find benchmark passages inside documents.

Documents are compared with benchmark items in windows as long as the item.
Every window gets a SimHash fingerprint; a multi-index over the items'
fingerprints returns all items within ``RADIUS`` bits, and the exact weighted
similarity of five-word shingles decides.

A window that shares no shingle with any item has similarity 0, so only
windows laid over a shared shingle are fingerprinted. That leaves few windows
per document, and one pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.textcols import Words, keep_texts, text_slices

SHINGLE = 5
# Texts of similarity 0.8 differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 19
_BLOCKS = 4
_BLOCK_BITS = 64 // _BLOCKS
_FLIPS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // _BLOCKS + 1)
                   for bits in combinations(range(_BLOCK_BITS), n)], np.uint64)
_FILTER_BITS = 22


def _fingerprint(hashes: np.ndarray) -> np.uint64:
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).view(np.uint64)[0]


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each weighted by how often it occurs."""
    _, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[:len(a)], minlength=where.max() + 1), np.bincount(where[len(a):], minlength=where.max() + 1)
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class BenchmarkIndex:
    """Shingles and fingerprints of a bounded set of items. Items of fewer
    than five words have no shingle and take no part."""

    def __init__(self, items: list[tuple[int, str]]):
        words = Words(pa.array([t for _, t in items], pa.large_string()))
        hashes = words.shingle_hashes(SHINGLE)
        self.items, self.shingles = [], []
        for (item, _), a, b in zip(items, words.first[:-1], words.first[1:], strict=True):
            if b - a >= SHINGLE:
                self.items.append(item)
                self.shingles.append(hashes[a:b - SHINGLE + 1])
        sizes = np.array([len(s) for s in self.shingles], np.int64)
        anchors = np.concatenate([*self.shingles, np.zeros(0, np.uint64)])
        # Equal anchors of one length and offset lay the same window.
        offset = np.arange(len(anchors)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        laid = np.unique(np.rec.fromarrays([anchors, offset, np.repeat(sizes, sizes)], names="hash,offset,size"))
        self.anchor, self.offset, self.size = laid["hash"].copy(), laid["offset"].copy(), laid["size"].copy()
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.anchor >> np.uint64(64 - _FILTER_BITS)] = True
        self.prints = np.array([_fingerprint(s) for s in self.shingles], np.uint64)
        self.blocks = []
        for b in range(_BLOCKS):
            value = self._block(self.prints, b)
            order = np.argsort(value, kind="stable")
            self.blocks.append((order, np.searchsorted(value[order], np.arange((1 << _BLOCK_BITS) + 1))))

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> np.ndarray:
        return prints >> np.uint64(b * _BLOCK_BITS) & np.uint64((1 << _BLOCK_BITS) - 1)

    def near(self, fingerprint: np.uint64) -> np.ndarray:
        """All items at most RADIUS bits from a fingerprint: some block of such
        an item differs in at most RADIUS // 4 bits."""
        found = []
        for b, (order, bounds) in enumerate(self.blocks):
            value = self._block(fingerprint, b) ^ _FLIPS
            low, high = bounds[value], bounds[value + np.uint64(1)]
            found += [order[x:y] for x, y in zip(low[high > low], high[high > low], strict=True)]
        items = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return items[np.bitwise_count(self.prints[items] ^ fingerprint) <= RADIUS]

    def matches(self, texts: pa.Array, least: float) -> list[tuple[int, int, int, int, float]]:
        """(text index, item index, first word, end word, similarity): for
        every text and item the best window of at least that similarity."""
        words = Words(texts)
        hashes = words.shingle_hashes(SHINGLE)
        hit = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)] & words.shingle_starts(SHINGLE))
        low, high = (np.searchsorted(self.anchor, hashes[hit], side) for side in ("left", "right"))
        hit, low, n = hit[high > low], low[high > low], (high - low)[high > low]
        entry = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        text = np.searchsorted(words.first, np.repeat(hit, n), "right") - 1
        begin = np.repeat(hit, n) - self.offset[entry]
        end = np.minimum(begin + self.size[entry], words.first[text + 1] - SHINGLE + 1)
        begin = np.maximum(begin, words.first[text])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for t, a, b in np.unique(np.stack([text, begin, end], axis=1), axis=0).tolist():
            window = hashes[a:b]
            for i in self.near(_fingerprint(window)).tolist():
                similarity = _similarity(window, self.shingles[i])
                if similarity >= least and similarity > best.get((t, i), (0.0,))[0]:
                    best[t, i] = similarity, a - int(words.first[t]), b + SHINGLE - 1 - int(words.first[t])
        return [(t, i, a, b, s) for (t, i), (s, a, b) in best.items()]


def _indexes(benchmark: DataFrame, chunk_bytes: int) -> Iterator[BenchmarkIndex]:
    """An index for every part of the benchmark of about ``chunk_bytes``; a
    larger benchmark takes more passes over the documents, not more memory."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = -(-size // chunk_bytes)
    for c in range(chunks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(chunks)) == c).orderBy("item_id", "text")
        yield BenchmarkIndex([tuple(r) for r in part.collect()])


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, chunk_bytes: int = 8 << 20) -> DataFrame:
    """One row for every document and benchmark item found in it: doc_id,
    item_id, start_word, end_word (words count from 0, end exclusive) and the
    window's similarity.

    Null and empty texts contain nothing; so do texts of fewer than five words.
    Repeated documents are each reported, and other columns play no part. An
    empty table on either side gives no rows.
    """
    schema = "doc_id long, item_id long, start_word long, end_word long, similarity double"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, chunk_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for part in text_slices(batches, "text"):
                rows = index.matches(part.column(1), similarity)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                    pa.array([index.items[r[1]] for r in rows], pa.int64()),
                    *(pa.array([r[k] for r in rows], pa.int64()) for k in (2, 3)),
                    pa.array([r[4] for r in rows], pa.float64()),
                ], names=["doc_id", "item_id", "start_word", "end_word", "similarity"])

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, chunk_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no
    benchmark item."""
    for index in _indexes(benchmark, chunk_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(texts: pa.Array, shared=shared) -> np.ndarray:
            keep = np.ones(len(texts), bool)
            keep[[r[0] for r in shared.value.matches(texts, similarity)]] = False
            return keep

        docs = keep_texts(docs, clean)
    return docs
