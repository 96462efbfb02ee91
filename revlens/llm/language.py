"""Language identification with language-bitmask n-gram filters.

Each language owns a Bloom filter of its typical n-grams. The filters are
stored bit-sliced: one slot holds a bit for every language, so one look-up
returns all languages that contain an n-gram. A text's n-grams are counted per
language, the counts are corrected for the filters' false positives, and the
language with the largest corrected share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.samples import per_label_sample
from revlens.llm.textcols import Words, keep_texts, text_bytes, text_slices

UNDETERMINED = "und"
NGRAM = 4
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class LanguageFilters:
    """languages, most frequent first; planes[p][slot], whose bit b belongs to
    language 8 p + b; and each filter's share of false positives. Its size
    depends on the number of slots and languages only."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive: np.ndarray


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(code, text index) of every n-gram of the texts' spaced words."""
    data = words.data.astype(np.uint32)
    if len(data) < NGRAM:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    code = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    bounds = np.append(words.start, len(words.data))[words.first]
    per_text = np.diff(bounds)
    text = np.repeat(np.arange(len(per_text)), per_text)[:len(code)]
    whole = text == np.repeat(np.arange(len(per_text)), per_text)[NGRAM - 1:]
    return code[whole], text[whole]


def _slots(code: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(code * np.uint32(m)) >> np.uint32(32 - bits) for m in _MULTIPLIERS]


def fit(labelled: DataFrame, rows_per_language: int = 1000, slot_bits: int = 20, typical: float = 0.25,
        least_count: int = 3) -> LanguageFilters | None:
    """Filters learned from ``labelled`` (doc_id, text, lang), of which about
    ``rows_per_language`` rows of each language are used; None without any.

    An n-gram enters the filter of every language where it is at least
    ``typical`` times as frequent as in the language that uses it most, so that
    passages in another language do not spoil a filter.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = per_label_sample(labelled.select("doc_id", "text", "lang"), "lang", rows_per_language)
    if not rows:
        return None
    texts: dict[str, list[str]] = {}
    for r in rows:
        texts.setdefault(r["lang"], []).append(r["text"])
    languages = sorted(texts, key=lambda k: (-len(texts[k]), k))
    found = [np.unique(_ngrams(Words(pa.array(texts[k], pa.large_string())))[0], return_counts=True) for k in languages]
    codes = np.unique(np.concatenate([c for c, _ in found]))
    rates, counts = np.zeros((2, len(languages), len(codes)))
    for i, (c, n) in enumerate(found):
        at = np.searchsorted(codes, c)
        counts[i, at], rates[i, at] = n, n / max(n.sum(), 1)
    member = (rates >= typical * rates.max(axis=0, initial=0)) & (counts >= least_count)
    planes = np.zeros(((len(languages) + 7) // 8, 1 << slot_bits), np.uint8)
    # A filter holds one table per hash function, told apart by the slot's parity.
    for i in range(len(languages)):
        for h, slot in enumerate(_slots(codes[member[i]], slot_bits - 1)):
            planes[i // 8][slot * 2 + h] |= np.uint8(1 << i % 8)
    filled = np.array([[(planes[i // 8][h::2] >> (i % 8) & 1).mean() for h in (0, 1)] for i in range(len(languages))])
    return LanguageFilters(tuple(languages), planes, filled.prod(axis=1))


def shares(filters: LanguageFilters, texts: pa.Array) -> np.ndarray:
    """(text, language): the share of a text's n-grams that the language
    contains, corrected for false positives, from 0 to 1."""
    code, text = _ngrams(Words(texts))
    first, second = (s * 2 + h for h, s in enumerate(_slots(code, filters.planes.shape[1].bit_length() - 2)))
    total = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    hits = []
    for plane in filters.planes:
        masks = plane[first] & plane[second]
        kinds = np.bincount(text * 256 + masks, minlength=len(texts) * 256).reshape(-1, 256)
        hits.append(kinds @ bits)
    seen = np.concatenate(hits, axis=1)[:, :len(filters.languages)] / total[:, None]
    return np.clip((seen - filters.false_positive) / np.maximum(1 - filters.false_positive, 1e-9), 0, 1)


def _has_letter(texts: pa.Array) -> np.ndarray:
    raw, offsets = text_bytes(texts)
    before = np.concatenate([[0], np.cumsum(_LETTER[raw])])
    found = before[offsets[1:]] > before[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def _decide(filters: LanguageFilters | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(language, score) of every text."""
    if filters is None:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    letters, found = _has_letter(texts), shares(filters, texts)
    names = np.array(filters.languages, object)[found.argmax(axis=1)]
    return np.where(letters, names, UNDETERMINED), np.where(letters, found.max(axis=1), 0.0)


def identify(docs: DataFrame, filters: LanguageFilters | None) -> DataFrame:
    """doc_id, lang_pred, score for every row of ``docs`` (doc_id, text).

    The score is the corrected share of n-grams of the predicted language.
    Texts that are null or have no letter get ``und`` and 0, as does every text
    when no language was learned. A text too short for any n-gram gets the most
    frequent language with score 0. Repeated rows are each returned, an empty
    table gives no rows, and other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            names, scores = _decide(shared.value, part.column(1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, filters: LanguageFilters | None, least_score: float = 0.2, least_ngrams: int = 12) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text may be in one of
    the learned languages.

    Null texts and those without a letter go. So do texts of ``least_ngrams``
    n-grams or more of which fewer than ``least_score`` are typical of any one
    language; where most n-grams of a language are typical of it, so few among
    twelve are all but impossible. Shorter texts, such as a greeting of one or
    two words, show too little to reject them and stay. Without learned languages all rows with a text stay. Very long
    texts are judged whole, repeated rows alike, and an empty table stays so."""
    if filters is None:
        return docs.where(F.col("text").isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def keep(texts: pa.Array) -> np.ndarray:
        names, scores = _decide(shared.value, texts)
        kept = scores >= least_score
        low = np.flatnonzero(~kept & (names != UNDETERMINED))
        if len(low):
            words = Words(texts.take(pa.array(low)))
            kept[low] = np.diff(np.append(words.start, len(words.data))[words.first]) < NGRAM - 1 + least_ngrams
        return kept

    return keep_texts(docs, keep)
