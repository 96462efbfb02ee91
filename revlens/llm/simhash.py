"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums the bits of a text's shingle hashes; texts that share most
shingles differ in few bits. Fingerprints within ``max_distance`` bits are
linked, and linked documents form groups.

Candidates come from deletion variants. A fingerprint is cut into so few
segments that two linked ones differ by at most one bit in some segment; each
segment is indexed once for every bit position left out, so that such a pair
meets in an equality join, where the true distance is checked.

A variant shared by many fingerprints (thousands of lightly edited copies)
would turn into all pairs. Those fingerprints are linked through their
neighbours instead: each one is filed under every value a few flipped bits
away, and all that meet at one value lie close enough to link to a single
one of them. No link between groups is lost, and the rows made grow with the
number of fingerprints, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.components import component_of
from revlens.llm.textcols import Words, text_slices

BITS = 64
# Hashes turned into bits at a time; the bits take 64 times the room of a byte.
SHINGLES_AT_ONCE = 1 << 15


def fingerprints_of(texts: pa.Array, shingle: int, seed: int = 42) -> np.ndarray:
    """The SimHash of each text: bit b is set if over half of the hashes of
    its word shingles, repeats included, have bit b. A text with fewer words
    than a shingle counts as one shingle; one without words gives 0."""
    words = Words(texts)
    per_text = np.diff(words.first)
    made = np.where(per_text > 0, np.maximum(per_text - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(made)), made)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    begin = words.first[:-1][text] + nth
    finish = np.minimum(begin + shingle, words.first[1:][text]) - 1
    data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    counts = np.zeros((len(made), BITS), np.int32)
    for low in range(0, len(begin), SHINGLES_AT_ONCE):
        part = slice(low, low + SHINGLES_AT_ONCE)
        hashes = np.fromiter(
            (digest(data[a:b], seed) for a, b in zip(words.start[begin[part]].tolist(), words.end[finish[part]].tolist(), strict=True)),
            np.uint64, len(begin[part]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        heads = np.flatnonzero(np.diff(text[part], prepend=-1))
        counts[text[part][heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    out = np.packbits(counts * 2 > made[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def simhash(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """doc_id, fp: the fingerprint of every document as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            fp = fingerprints_of(part.column(1), shingle, seed).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fp)], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fp long")


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _spread(prints: DataFrame) -> DataFrame:
    """``prints`` over all shuffle partitions. They are small, so that Spark
    would merge them into few tasks, but each row is about to become many."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _segment_variants(prints: DataFrame, max_distance: int) -> DataFrame:
    """fp, variant, rest: every segment with one bit left out."""
    segments = max_distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [_signed(((1 << high) - (1 << low)) & ~(1 << bit)) for low, high in zip(edges, edges[1:], strict=False) for bit in range(low, high)]
    return prints.select("fp", F.posexplode(F.array(*map(F.lit, masks))).alias("variant", "mask")).select(
        "fp", "variant", F.col("fp").bitwiseAND(F.col("mask")).alias("rest"))


def _signed(x: int) -> int:
    x &= (1 << BITS) - 1
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _crowd_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """src, dst: links that join all groups among ``prints``, found at shared
    neighbours. Two fingerprints that meet at a value after flipping i and j
    bits differ by at most i + j; each value links its members to the one with
    the fewest flips wherever that bound holds."""
    reach = (max_distance + 1) // 2
    flips = [_signed(sum(1 << b for b in bits)) for n in range(reach + 1) for bits in combinations(range(BITS), n)]
    near = _spread(prints).select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fp", F.bit_count("flip").alias("flips"), F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
    # No more fingerprints can meet at a value than there are flips.
    centre = F.min(F.struct("flips", "fp")).over(Window.partitionBy("at"))
    return (
        near.withColumn("c", centre)
        .where((F.col("c.fp") != F.col("fp")) & (F.col("flips") + F.col("c.flips") <= max_distance))
        .select(F.col("c.fp").alias("src"), F.col("fp").alias("dst")).distinct()
    )


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """src, dst: links between distinct fingerprints ``fp`` at most
    ``max_distance`` bits apart, enough of them to join every group."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must lie between 0 and 6")
    if max_distance == 0:
        return prints.select(F.col("fp").alias("src"), F.col("fp").alias("dst")).limit(0)
    # One pass over the sorted variants tells pairs from crowds.
    bucket = Window.partitionBy("variant", "rest").orderBy("fp")
    before, after = F.lag("fp").over(bucket), F.lead("fp").over(bucket)
    crowd = (before.isNotNull() & after.isNotNull()) | F.lag("fp", 2).over(bucket).isNotNull() | F.lead("fp", 2).over(bucket).isNotNull()
    met = _segment_variants(_spread(prints), max_distance).select("fp", before.alias("before"), crowd.alias("crowd")).select(
        "fp", "crowd", F.when(~F.col("crowd"), F.col("before")).alias("before")).where("crowd or before is not null").distinct().checkpoint()
    pairs = met.where("not crowd").select(F.col("before").alias("src"), F.col("fp").alias("dst")).where(_distance("src", "dst") <= max_distance)
    return pairs.unionByName(_crowd_links(met.where("crowd").select("fp"), max_distance)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the least doc_id that can be reached over links between
    fingerprints at most ``max_distance`` bits apart.

    Null and blank texts have fingerprint 0 and link like any other. Repeated
    rows are each returned; a null doc_id is returned with its group but never
    names one (a group of nothing else has a null component_id). An empty table
    gives no rows; other columns of ``docs`` play no part.
    """
    prints = simhash(docs, shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    links = fingerprint_links(distinct.select("fp"), max_distance).checkpoint()
    linked = component_of(links)
    named = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    groups = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = named.join(groups, "component").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs``, with all their columns, without near-duplicates: of every
    group the document with the least doc_id stays, once if its row repeats.
    Rows without a doc_id cannot be told apart by it, so they all stay."""
    kept = near_duplicates(docs, shingle, max_distance).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
