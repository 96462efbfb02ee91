"""Pack whole documents into as few training sequences as possible.

Documents are dealt to partitions, and each partition fills sequences best-fit
decreasing: the longest document first, always into the fullest sequence with
room for it. A lower bound tells how many sequences the partition needs at
least. It comes from dual-feasible functions: they change sizes in such a way
that what fits into one sequence still adds up to at most one, so that the
changed sizes' sum is a bound as well.

A partition that needs no more sequences than its bound is certified, and
offers only its emptiest sequence again. A partition with a gap offers every
sequence that is not full. The documents of all these sequences are exchanged
between fewer partitions and packed anew, until that saves no more sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.stored import stored
from revlens.llm.textcols import text_slices
from revlens.llm.tokens import encoder, with_end

PIECES = "piece_id long, doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{PIECES}, sequence_id long, offset long, settled boolean, bins long"


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """No fewer than this many bins of ``capacity`` can hold ``sizes``."""
    if not len(sizes):
        return 0
    count = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    # Sizes above capacity - t count as a whole bin, those below t as nothing.
    number, volume = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    cut = number[-1] - number[capacity - t] + -(-(volume[capacity - t] - volume[t - 1]) // capacity)
    best = max(-(-int(volume[-1]) // capacity), int(cut.max(initial=0)))
    # Sizes rounded down to a multiple of 1/k, unless they are one of 1/(k+1).
    for k in range(1, 33):
        parts, exact = size * (k + 1) // capacity, size * (k + 1) % capacity == 0
        changed = np.where(exact, parts * k, parts * (k + 1))
        best = max(best, -(-int((count * changed).sum()) // (k * (k + 1))))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin of each size, offset of each size in its bin, room left by bin)."""
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    left: list[int] = []
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(left)
            left.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        left[b] = room - size
        if left[b]:
            with_room[left[b]].append(b)
            rooms |= 1 << left[b]
    return bins, offsets, np.array(left, np.int64)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 4096) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text), written to the shared work area.

    One row per piece: piece_id (unique), doc_id, piece (its number in the
    document), start (the document's ids before it), length, ids_crc32 and ids
    (as little-endian unsigned 32-bit numbers). Documents end with ``end_id``;
    only those of more than ``length`` ids are cut, into pieces of that length.

    A null text is an empty one and gives the end alone; very long texts are
    encoded whole; repeated rows are encoded each, a null doc_id stays null, an
    empty table gives no rows and other columns play no part.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, made = encoder(definition.value), TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "text"):
            ids, offsets = with_end(*coder.encode(batch.column(1)), end_id)
            size = np.diff(offsets)
            count = -(-size // length)
            doc = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            begin = offsets[:-1][doc] + piece * length
            bounds = np.append(begin, len(ids))
            data = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds * 4), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(made, made + len(doc))), batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                pa.array(piece * length), pa.array(np.diff(bounds)), pa.array(crc, pa.int64()), packed.cast(pa.binary()),
            ], names=["piece_id", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            made += len(doc)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(run, f"{PIECES}, ids binary"), "best-fit-ids")


def _packed_once(pieces: DataFrame, capacity: int, partitions: int, turn: int) -> DataFrame:
    """Pieces dealt to ``partitions`` and packed there. ``settled`` marks
    those whose sequence is not offered again; ``bins`` is 1 for one piece of
    each sequence and 0 for the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        sizes = rows["length"].to_numpy()
        bins, offsets, left = best_fit_decreasing(sizes, capacity)
        open_bins = left > 0
        if len(left) == lower_bound(sizes, capacity):
            open_bins &= np.arange(len(left)) == np.argmax(left)
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        for name, values in (("sequence_id", first + bins), ("offset", offsets), ("settled", ~open_bins[bins]),
                             ("bins", (offsets == 0).astype(np.int64))):
            rows = rows.append_column(name, pa.array(values))
        yield from rows.to_batches(max_chunksize=50_000)

    dealt = pieces.repartition(partitions, F.xxhash64("piece_id", F.lit(turn)))
    return stored(dealt.mapInArrow(run, _PLACED), "best-fit-round")


def place(pieces: DataFrame, length: int = 4096, per_partition: int = 100_000) -> DataFrame:
    """``pieces`` (as token_pieces gives them, their ids left aside) with
    sequence_id and offset: no sequence holds more than ``length`` ids, and
    there are as few sequences as the exchanges reach. Tasks hold about
    ``per_partition`` rows of numbers at a time."""
    names = [f.split()[0] for f in PIECES.split(", ")]
    pieces = pieces.select(*names)
    full = F.col("length") == length
    done = [pieces.where(full).withColumns({"sequence_id": -1 - F.col("piece_id"), "offset": F.lit(0).cast("long")})]
    waiting, held, turn = pieces.where(~full), None, 0
    while True:
        n = waiting.count()
        partitions = -(-n // per_partition)
        if not n:
            break
        turn += 1
        packed = _packed_once(waiting, length, partitions, turn)
        if held is not None and packed.agg(F.sum("bins")).first()[0] >= held.agg(F.sum("bins")).first()[0]:
            done.append(held)
            break
        if partitions == 1:
            done.append(packed)
            break
        done.append(packed.where("settled"))
        held = packed.where(~F.col("settled"))
        waiting = held.select(*names)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part.select(*names, "sequence_id", "offset"))
    return out


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """sequence_id and ids: the training sequences themselves, from the ids of
    token_pieces and the places that ``place`` gave them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(x["ids"] for x in row), "<u4").astype(np.int32) for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["sequence_id", "ids"])

    joined = placed.select("piece_id", "sequence_id", "offset").join(pieces.select("piece_id", "ids"), "piece_id")
    return joined.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")).mapInArrow(
        run, "sequence_id long, ids array<int>")
