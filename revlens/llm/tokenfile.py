"""Token files: the ids of a corpus in document order, compressed document by
document with a shared dictionary.

A file set is a folder with two Parquet tables. ``dictionary`` holds the
zstandard dictionary and its hash. ``blocks`` holds runs of documents in
ascending doc_id order; each row keeps the documents' ids compressed one by
one, an index of where each begins, and the hash of the dictionary they need.
One document can so be read alone: the range of doc_ids in a row lets Parquet
skip the others, and the index leads to its bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.stored import stored
from revlens.llm.textcols import text_slices
from revlens.llm.tokens import encoder, with_end

BLOCKS = ("part int, start long, n_ids long, first_doc_id long, last_doc_id long, dictionary string, id_bytes int, "
          "doc_ids array<long>, sizes array<long>, offsets array<long>, payload binary")
_LEVEL = 3


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; the samples themselves where they are too few."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, dictionary_bytes: int = 64 << 10,
                 sample_rows: int = 400) -> None:
    """Write the ids of ``docs`` (doc_id, text) to the new folder ``path``.

    ``tokenizer`` is a tokenizer's JSON definition; every document ends with
    ``end_id``. The dictionary is trained on about ``sample_rows`` documents,
    chosen by a hash of their doc_id. Null texts count as empty, null doc_ids
    come first, repeated rows are written each, and an empty table gives an
    empty file set. Other columns play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    definition = spark.sparkContext.broadcast(tokenizer)
    id_type = "<u2" if max(_ids_of(tokenizer), end_id) < 1 << 16 else "<u4"

    def arrays(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = with_end(*encoder(definition.value).encode(part.column(1)), end_id)
        return ids.astype(id_type), offsets

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            ids, offsets = arrays(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())], names=["ids"])

    one_in = max(docs.count() // sample_rows, 1)
    chosen = docs.where(F.pmod(F.xxhash64(F.lit("dictionary"), "doc_id"), F.lit(one_in)) == 0).limit(2 * sample_rows)
    content = _dictionary([bytes(r["ids"]) for r in chosen.mapInArrow(serialise, "ids binary").collect()], dictionary_bytes)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, bytearray(content))], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(content)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id, start = TaskContext.get().partitionId(), 0
        press = zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value)) if shared.value else None
        for part in text_slices(batches, "text", 2 << 20):
            ids, offsets = arrays(part)
            frames = [press.compress(ids[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            keys = part.column(0).to_pylist()
            known = [k for k in keys if k is not None]
            row = {"part": part_id, "start": start, "n_ids": len(ids), "first_doc_id": min(known, default=None),
                   "last_doc_id": max(known, default=None), "dictionary": name, "id_bytes": ids.itemsize, "doc_ids": keys,
                   "sizes": np.diff(offsets), "offsets": np.cumsum([0, *map(len, frames)]), "payload": b"".join(frames)}
            start += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[f.name]], f.type) for f in _BLOCK_TYPES], schema=_BLOCK_TYPES)

    # Equal doc_ids are told apart by their texts, so that the order is fixed.
    order = ["doc_id", F.xxhash64("text")]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compress, BLOCKS).write.parquet(f"{path}/blocks")


_BLOCK_TYPES = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("first_doc_id", pa.int64()), ("last_doc_id", pa.int64()),
    ("dictionary", pa.string()), ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("payload", pa.binary())])


def _ids_of(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer).get_vocab_size(with_added_tokens=True)


def _documents(blocks: pa.RecordBatch, dictionary: bytes, wanted: set[int] | None) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(block, doc_id, ids before it in its part, ids) of a batch of blocks."""
    press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else None
    for i in range(blocks.num_rows):
        payload = memoryview(blocks["payload"][i].as_buffer())
        keys, offsets = blocks["doc_ids"][i].as_py(), blocks["offsets"][i].values.to_numpy()
        sizes = blocks["sizes"][i].values.to_numpy()
        starts = blocks["start"][i].as_py() + np.cumsum(sizes) - sizes
        for k, key in enumerate(keys):
            if wanted is None or key in wanted:
                data = press.decompress(payload[offsets[k]:offsets[k + 1]])
                yield i, key, int(starts[k]), np.frombuffer(data, f"<u{blocks['id_bytes'][i].as_py()}")


def _dictionary_of(spark: SparkSession, path: str):
    name, content = spark.read.parquet(f"{path}/dictionary").select("hash", "content").first()
    if hashlib.sha256(content).hexdigest() != name:
        raise ValueError(f"the dictionary of {path} is damaged")
    return name, spark.sparkContext.broadcast(bytes(content))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """doc_id, ids of single documents; only blocks that can hold them are
    read, and only these documents are decompressed."""
    name, shared = _dictionary_of(spark, path)
    wanted = set(doc_ids)
    near = F.lit(False)
    for d in sorted(wanted):
        near = near | ((F.col("first_doc_id") <= d) & (F.col("last_doc_id") >= d))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, ids) for _, d, _, ids in _documents(batch, shared.value, wanted)]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in rows], pa.int64()),
                                              pa.array([ids for _, ids in rows], pa.list_(pa.int64()))], names=["doc_id", "ids"])

    return spark.read.parquet(f"{path}/blocks").where(near & (F.col("dictionary") == name)).mapInArrow(run, "doc_id long, ids array<long>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers) of every document,
    from a file set's decompressed contents."""
    name, shared = _dictionary_of(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    damaged = blocks.where(F.col("dictionary") != name).limit(1).count()
    if damaged:
        raise ValueError(f"{path} holds blocks of another dictionary")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base")), "token-bases")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(batch["part"][i].as_py(), d, start, len(ids), zlib.crc32(ids.astype("<u4")))
                    for i, d, start, ids in _documents(batch, shared.value, None)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                             names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = blocks.select("part", "start", "id_bytes", "doc_ids", "sizes", "offsets", "payload").mapInArrow(
        run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(bases, "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
