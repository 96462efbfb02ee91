"""Pack documents into full training sequences with a fixed source mixture.

Sources are queues of tokens, served by deficit round-robin. In every round,
which is one sequence long, a queue earns its target share; it pays out once
it has earned a piece worth cutting, and what it could not pay out yet, down
to fractions of a token, stays on its account for later rounds. Every sequence
so holds the target proportions, but for the balances carried over.

Because earnings are linear, the round and the place of every token follow
from its position in its queue alone. Tasks therefore lay out their documents
independently, and the balances carry across sequences and partitions alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.stored import stored
from revlens.llm.textcols import text_slices
from revlens.llm.tokens import encoder, with_end

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, source string")


@dataclass(frozen=True)
class Schedule:
    """Round-robin over queues of ``totals`` tokens with target ``shares``."""

    totals: np.ndarray
    shares: np.ndarray
    length: int
    least_piece: int = 64

    @property
    def every(self) -> np.ndarray:
        """Rounds between two payouts of a queue."""
        return np.maximum(np.ceil(self.least_piece / (self.shares * self.length)), 1).astype(np.int64)

    def _paid(self, queue: np.ndarray, payouts: np.ndarray) -> np.ndarray:
        """Tokens a queue has given after so many payouts."""
        earned = np.floor(payouts * (self.shares * self.length * self.every)[queue]).astype(np.int64)
        return np.minimum(earned, self.totals[queue])

    def pieces(self, queue: np.ndarray, start: np.ndarray, end: np.ndarray):
        """(document, first token, end token, global position) of the pieces of
        documents that lie at [start, end) in their queues, each piece inside
        one sequence."""
        rate = (self.shares * self.length * self.every)[queue]
        first = np.maximum(np.floor(start / rate).astype(np.int64) - 1, 0)
        count = np.ceil(end / rate).astype(np.int64) + 1 - first
        doc = np.repeat(np.arange(len(queue)), count)
        payout = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count - first, count)
        low = np.maximum(self._paid(queue[doc], payout), start[doc])
        high = np.minimum(self._paid(queue[doc], payout + 1), end[doc])
        doc, payout, low, high = (x[low < high] for x in (doc, payout, low, high))
        at = low - self._paid(queue[doc], payout) + self._before(queue[doc], payout)
        cut = low + (-at % self.length)
        inner = (cut > low) & (cut < high)
        return (np.concatenate([doc, doc[inner]]), np.concatenate([low, cut[inner]]),
                np.concatenate([np.where(inner, cut, high), high[inner]]), np.concatenate([at, (at + cut - low)[inner]]))

    def _before(self, queue: np.ndarray, payout: np.ndarray) -> np.ndarray:
        """Tokens given by all queues before a payout; within a round queues
        pay in order. Queues with rare payouts take turns by their number."""
        every = self.every
        turn = np.arange(len(every)) % every
        now = payout * every[queue] + turn[queue]
        total = np.zeros(len(queue), np.int64)
        for q in range(len(every)):
            done = (now - turn[q] + every[q] - 1) // every[q] + ((now >= turn[q]) & ((now - turn[q]) % every[q] == 0) & (q < queue))
            total += self._paid(np.full(len(queue), q), np.maximum(done, 0))
        return total


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 1024, shares: dict[str, float] | None = None,
         max_queues: int = 4096) -> DataFrame:
    """One row per piece: doc_id, start and length within the document's ids,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id, offset in that sequence, and source.

    ``docs`` holds doc_id, text and source; ``tokenizer`` is a tokenizer's JSON
    definition. Each document ends with ``end_id``. Every token lies in exactly
    one piece, and all sequences but the last are full. ``shares`` gives target
    proportions by source; sources without one share a common queue. By default
    targets are the sources' own proportions, and every source has a queue; of
    more than ``max_queues`` - 1, those with fewest documents share one. A source
    that runs out leaves its room to the others.

    A null text is an empty one, so it takes one token; a null source counts as
    the empty name; repeated rows are packed each; an empty table gives no rows
    and other columns play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    if shares is None:
        largest = docs.groupBy("source").count().orderBy(F.desc("count"), "source").limit(max_queues - 1)
    else:
        largest = docs.where(F.col("source").isin([s for s, share in shares.items() if share > 0])).select("source").distinct()
    own = [r["source"] for r in largest.collect()]
    queue_of = {s: i for i, s in enumerate(own)}
    definition = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(definition.value), TaskContext.get().partitionId()
        filled = np.zeros(len(own) + 1, np.int64)
        for batch in text_slices(batches, "text"):
            ids, offsets = with_end(*coder.encode(batch.column(1)), end_id)
            queue = np.array([queue_of.get(s, len(own)) for s in batch.column(2).to_pylist()], np.int64)
            size, start = np.diff(offsets), np.zeros(len(queue), np.int64)
            for q in np.unique(queue):
                mine = queue == q
                ends = filled[q] + np.cumsum(size[mine])
                start[mine], filled[q] = ends - size[mine], ends[-1]
            small = ids.max(initial=0) < 1 << 16
            data = ids.astype("<u2" if small else "<u4")
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int64) * data.itemsize), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(np.full(len(size), part, np.int32)), pa.array(queue.astype(np.int32)),
                pa.array(start), pa.array(size), packed.cast(pa.binary()),
            ], names=["doc_id", "source", "part", "queue", "start", "size", "ids"])

    rows = stored(docs.mapInArrow(
        encode, "doc_id long, source string, part int, queue int, start long, size long, ids binary"), "packing-ids")
    ahead = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(rows.groupBy("part", "queue").agg(F.sum("size").alias("held")).select(
        "part", "queue", "held", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("base")), "packing-bases")
    totals = np.zeros(len(own) + 1, np.int64)
    for q, n in bases.groupBy("queue").agg(F.sum("held")).collect():
        totals[q] = n
    wanted = totals.astype(float)
    if shares is not None:
        wanted[:-1] = [shares[s] for s in own]
        wanted[-1] = max(0.0, 1 - wanted[:-1].sum())
    # An unwanted or empty queue still needs a way out: a last trickle.
    wanted = np.maximum(wanted / max(wanted.sum(), 1e-9), 1e-6)
    plan = Schedule(totals, wanted / wanted.sum(), length, min(64, length))

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, start, size = (batch[c].to_numpy() for c in ("queue", "at", "size"))
            doc, low, high, at = plan.pieces(queue, start, start + size)
            ids = [memoryview(x.as_buffer()) for x in batch["ids"]]
            width = np.array([len(x) for x in ids], np.int64) // np.maximum(size, 1)
            low, high = low - start[doc], high - start[doc]
            crc = [zlib.crc32(np.frombuffer(ids[d], f"<u{w}")[a:b].astype("<u4"))
                   for d, w, a, b in zip(doc.tolist(), width[doc].tolist(), low.tolist(), high.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(doc)), pa.array(low), pa.array(high - low), pa.array(crc, pa.int64()),
                pa.array(size[doc]), pa.array(at // length), pa.array(at % length), batch["source"].take(pa.array(doc)),
            ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    placed = rows.join(bases.select("part", "queue", "base"), ["part", "queue"]).select(
        "doc_id", "source", "queue", (F.col("start") + F.col("base")).alias("at"), "size", "ids")
    return placed.mapInArrow(lay, PIECES)
