"""Exactly repeated passages with a sparse suffix array.

A full suffix array has an entry for every word. Here only suffixes that begin
at minimisers are kept: places whose shingle has the least hash among
some number of neighbours. Equal passages select equal places, so every passage of
``least_words`` words holds one near its start. The suffixes are sorted,
neighbours that begin with the same words are compared, and each match is
extended left and right to its full length.

Many documents may share a line that is too short to count, and only two of them
more than that line. Sorted by what follows the line alone, other documents could
stand between these two. So wherever suffixes that begin alike stand in different
surroundings, one suffix of each kind is sorted again by every passage of
``least_words`` words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.repeats import SHINGLE, compare, keyed, neighbour_links, window_minima
from revlens.llm.stored import stored
from revlens.llm.textcols import Words, mix, text_slices


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of at least ``least_words`` words that two documents share word
    for word (letter case of A-Z and the kind of white space aside): doc_id,
    start_word, end_word, other_doc_id, other_start_word, other_end_word and
    similarity, which is 1.

    A passage in many documents links each to its neighbour in sorted order,
    so every document with a repeated passage is returned, without all pairs.
    Null and short texts repeat nothing; repeated rows count once; rows without
    a doc_id take no part; an empty table gives no rows and other columns play
    no part. Very long texts are read whole.
    """
    if least_words < 3 * SHINGLE:
        raise ValueError(f"least_words must be at least {3 * SHINGLE}")
    # A minimiser lies in the first `window` places of a passage, so that many
    # words less than the whole follow it.
    window = least_words * 2 // 5
    prefix = least_words - window + 1

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part["text"])
            hashes = np.where(words.shingle_starts(SHINGLE), words.shingle_hashes(SHINGLE) | np.uint64(1), np.uint64(0))
            at = window_minima(hashes, window)
            at = at[words.shingle_starts(prefix)[at]]
            text, begins = words.text_of()[at], words.shingle_hashes(prefix)
            # All passages that select this place lie between low and high; three
            # overlapping stretches name the words there.
            low = np.maximum(words.first[text], at - window + 1)
            high = np.minimum(words.first[text + 1], at + least_words)
            around = mix(begins[low] + mix(begins[at] + mix(begins[high - prefix] + ((at - low) * least_words + high - at).astype(np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(begins[at].view(np.int64)), pa.array(around.view(np.int64)), part["doc"].take(pa.array(text)),
                 pa.array(at - words.first[text])], names=["value", "around", "doc", "place"])

    kept = stored(keyed(docs).select("doc", "text").mapInArrow(suffixes, "value long, around long, doc long, place long"), "suffixes")
    kinds = stored(kept.groupBy("value", "around").agg(F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place")), "suffix-kinds")
    mixed = kinds.groupBy("value").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low <> high").select("value")
    wanted = stored(kinds.join(mixed, "value").groupBy("doc").agg(F.collect_set("place").alias("places")), "suffixes-wanted")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every passage around the wanted places, once."""
        for part in text_slices(batches, "text"):
            words = Words(part["text"])
            n = np.diff(part["places"].offsets.to_numpy())
            at = part["places"].flatten().to_numpy() + np.repeat(words.first[:-1], n)
            near = np.zeros(len(words) + 1, np.int64)
            np.add.at(near, np.maximum(at - window + 1, np.repeat(words.first[:-1], n)), 1)
            np.add.at(near, at + 1, -1)
            start = np.flatnonzero((np.cumsum(near)[:-1] > 0) & words.shingle_starts(least_words))
            text = words.text_of()[start]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.shingle_hashes(least_words)[start].view(np.int64)), part["doc"].take(pa.array(text)),
                 pa.array(start - words.first[text])], names=["value", "doc", "place"])

    around = keyed(docs).join(wanted, "doc").dropDuplicates(["doc"]).select("doc", "text", "places").mapInArrow(
        passages, "value long, doc long, place long")
    links = neighbour_links(kept.select(F.col("around").alias("value"), "doc", "place")).unionByName(neighbour_links(around))
    reach = prefix + window

    def regions(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Links on one diagonal whose surroundings touch are one match."""
        order = np.lexsort((a, a - b))
        a, b = a[order], b[order]
        new = np.append(True, ((a - b)[1:] != (a - b)[:-1]) | (a[1:] - a[:-1] > 2 * reach))
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(a)) - 1
        # Equal room on both sides keeps both stretches aligned.
        left = np.minimum(np.minimum(a[first], b[first]), reach)
        return list(zip((a[first] - left).tolist(), (a[last] + 2 * reach).tolist(),
                        (b[first] - left).tolist(), (b[last] + 2 * reach).tolist(), strict=True))

    def matches(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """Runs of equal shingles long enough for a passage."""
        n = min(len(x), len(y))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], x[:n] == y[:n], [False]]).astype(np.int8)))
        return [(s, e, s, e, 1.0) for s, e in edges.reshape(-1, 2).tolist() if e - s + SHINGLE - 1 >= least_words]

    return compare(docs, links.distinct(), regions, matches)
