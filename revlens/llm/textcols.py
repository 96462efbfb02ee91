"""Vectorised text helpers for Arrow columns.

A batch of texts is one byte buffer with offsets. Splitting words and hashing
word shingles works on that buffer with numpy, for all texts of a batch at
once; memory stays bounded because batches are cut by bytes first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd base has an inverse modulo 2**64, so hashes of any stretch follow
# from prefix sums.
_BASE = 0x9E3779B97F4A7C15
# Text is hashed in blocks of about this many bytes, so that the base's powers
# stay few.
HASH_BYTES = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = (_powers(b, 2 * HASH_BYTES) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse. Only a word longer
    than a block needs more than those kept."""
    if n <= len(_UP):
        return _UP, _DOWN
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``max_bytes`` of text; a
    longer text forms a slice of its own. Null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = pa.RecordBatch.from_arrays(
            [texts if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def keep_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose ``text`` the
    vectorised test ``keep`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [keep(part["text"]) for part in text_slices(iter([batch]), "text")]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return docs.mapInArrow(run, docs.schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a large_string column without nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a slice of texts: runs of bytes other than ``separators``
    (ASCII white space by default), with A-Z lower-cased.

    data        the words' bytes, each followed by one space
    start, end  where each word lies in ``data``
    first       index of each text's first word; one more entry ends the last
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = _SPACE):
        raw, offsets = text_bytes(texts)
        space = separators[raw]
        begins = ~space
        begins[1:] &= space[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = ~space[heads]
        self.raw_start = np.flatnonzero(begins)
        ends = ~space
        ends[:-1] &= space[1:]
        tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        ends[tails] = ~space[tails]
        self.raw_end = np.flatnonzero(ends) + 1
        self.raw_offsets = offsets
        self.first = np.searchsorted(self.raw_start, offsets)
        length = self.raw_end - self.raw_start
        self.end = np.cumsum(length + 1) - 1
        self.start = self.end - length
        self.data = np.full(int(length.sum()) + len(length), 32, np.uint8)
        inside = np.ones(len(self.data), bool)
        inside[self.end] = False
        self.data[inside] = _LOWER[raw[~space]]

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def shingle_hashes(self, size: int) -> np.ndarray:
        """A 64-bit hash of the ``size`` words from each word on; entries
        whose words would reach past the end of their text mean nothing."""
        n, at = len(self), 0
        out = np.zeros(n, np.uint64)
        while at < n:
            first = self.start[at]
            stop = max(at + 1, int(np.searchsorted(self.start, first + HASH_BYTES)))
            last = np.minimum(np.arange(at, stop) + size - 1, n - 1)
            data = self.data[first:self.end[last[-1]]]
            up, down = _power_tables(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
            begins = self.start[at:stop] - first
            out[at:stop] = mix((sums[self.end[last] - first] - sums[begins]) * down[begins])
            at = stop
        return out

    def shingle_starts(self, size: int) -> np.ndarray:
        """Whether ``size`` words of one text begin at each word."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self))
        return left >= size
