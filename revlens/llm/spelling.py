"""Group spelling variants: rare words one edit away from a frequent one.

Near words are found in sorted lists. The edit matrix between a word and a
list is filled row by row, one row for each letter of the list's words, and
only in the band of cells that a single edit can reach. Words that begin alike
share their first rows, so a row is computed once for a whole range of the
sorted list, and the longest common prefixes of neighbours tell where a range
splits. A range whose shared beginning is already more than one edit away is
left out with all its words.

Two words that differ by one edit agree in two of their three thirds. The
vocabulary is therefore dealt into many short lists of words that agree in
those letters, and every pair is found in exactly one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.stored import stored
from revlens.llm.textcols import text_bytes, text_slices

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def letter_runs(texts: pa.Array) -> pa.Array:
    """The longest runs of letters (A-Z, a-z and U+00C0 to U+00FF) of a
    large_string column without nulls, with A-Z lower-cased."""
    raw, offsets = text_bytes(texts)
    letter = _ASCII_LETTER[raw]
    # UTF-8 writes U+00C0 to U+00FF as 0xC3 and a second byte.
    accented = np.flatnonzero(raw == 0xC3)
    letter[accented] = letter[accented + 1] = True
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = letter[heads]
    before = np.concatenate([[0], np.cumsum(letter)])
    bounds = np.append(before[np.flatnonzero(begins)], before[-1])
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(_LOWER[raw[letter]]))


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """word, n: the words of all texts with at least ``least_length`` letters
    and ``least_count`` occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def summed() -> pa.RecordBatch:
            total = pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).select(["word", "n_sum"])
            return total.combine_chunks().rename_columns(["word", "n"]).to_batches()[0]

        for batch in text_slices(batches, "text"):
            words = letter_runs(batch.column(0))
            counts = words.filter(pc.greater_equal(pc.utf8_length(words), least_length)).value_counts()
            held.append(pa.table({"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")}))
            rows += len(counts)
            if rows > 1_000_000:
                yield summed()
                held, rows = [], 0
        if rows:
            yield summed()

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _thirds(length: Column) -> Column:
    """The three lists that a word enters as one of words with ``length``
    letters or one more: (length, kind, letters that all words share)."""
    word = F.col("word")
    first, second = F.floor(length / 3).cast("int"), F.floor(2 * length / 3).cast("int")
    end = F.char_length(word) + 1
    kept = (F.substring(word, F.lit(1), second), F.substring(word, end - (length - first), length),
            F.concat_ws(" ", F.substring(word, F.lit(1), first), F.substring(word, end - (length - second), length)))
    return F.array(*(F.struct(length.cast("int").alias("length"), F.lit(i).alias("kind"), k.alias("shared")) for i, k in enumerate(kept)))


def _pairs(words: list[str], group: np.ndarray, kind: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of words exactly one edit apart, found for the words of ``n``
    letters among all words of their ``group``. ``words`` have ``n`` letters
    or one more and are sorted in each group."""
    size = len(words)
    letters = np.frombuffer("".join(w.ljust(n + 1, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(size, n + 1)
    whole = letters[:, n] == 0
    same = np.concatenate([letters[1:] == letters[:-1], np.zeros((size - 1, 1), bool)], axis=1)
    prefix = np.append(-1, np.argmin(same, axis=1))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    prefix[starts] = -1
    # One state for each word searched and range of the list: the matrix row
    # after the range's shared letters, at the diagonal and beside it.
    asked = np.flatnonzero(whole)
    inside = np.searchsorted(starts, asked, "right") - 1
    low, high = starts[inside], np.append(starts[1:], size)[inside]
    keep = high - low > 1
    asked, low, high = asked[keep], low[keep], high[keep]
    row = np.tile(np.array([[9], [0], [1]], np.int8), len(asked))
    found = []
    for depth in range(n + 1):
        splits = np.flatnonzero(prefix == depth)
        a, b = np.searchsorted(splits, low, "right"), np.searchsorted(splits, high, "left")
        count = b - a + 1
        state = np.repeat(np.arange(len(asked)), count)
        nth = np.arange(len(state)) - np.repeat(np.cumsum(count) - count, count)
        # The last split may lie past the end; it is only read where nth > 0.
        edge = np.append(splits, size)
        at = a[state] + nth
        new_low = np.where(nth == 0, low[state], edge[np.maximum(at - 1, 0)])
        new_high = np.where(nth == count[state] - 1, high[state], edge[np.minimum(at, len(splits))])
        asked, old = asked[state], row[:, state]
        letter, own = letters[new_low, depth], letters[asked]
        changed = np.full((3, len(asked)), 9, np.int8)
        for k in (-1, 0, 1):
            j = depth + k  # The letter of the searched word beside this cell.
            if 0 <= j < n:
                changed[k + 1] = old[k + 1] + (own[:, j] != letter)
        step = changed.copy()
        step[0] = np.minimum(changed[0], old[1] + 1)
        step[1] = np.minimum(np.minimum(changed[1], old[2] + 1), step[0] + 1)
        step[2] = np.minimum(changed[2], step[1] + 1)
        if depth == n:
            # Words of n letters end here; the others have one letter more.
            ends = np.where(letter == 0, old[1], step[0])
            found.append((asked[ends == 1], new_low[ends == 1]))
            break
        near = step.min(axis=0) <= 1
        asked, low, high, row = asked[near], new_low[near], new_high[near], np.minimum(step[:, near], 9)
    left, right = found[-1]
    # Each pair counts in the list of the thirds that its edit leaves alone.
    differs = np.argmin(np.concatenate([letters[left] == letters[right], np.zeros((len(left), 1), bool)], axis=1), axis=1)
    wanted = np.where(differs >= 2 * n // 3, 0, np.where(differs < n // 3, 1, 2))
    mine = wanted == kind[left]
    return left[mine], right[mine]


def near_words(counts: DataFrame) -> DataFrame:
    """word, near, near_n: every two words of ``counts`` (word, n; no word
    twice) that differ by one inserted, deleted or replaced letter, in both
    directions."""

    def scan(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        lengths, kinds = rows["length"].to_numpy(), rows["kind"].to_numpy()
        shared, words = rows["shared"].combine_chunks(), rows["word"].combine_chunks()
        new = np.ones(len(words), bool)
        new[1:] = pc.not_equal(shared[1:], shared[:-1]).to_numpy(zero_copy_only=False)
        new[1:] |= (kinds[1:] != kinds[:-1]) | (lengths[1:] != lengths[:-1])
        group, all_words = np.cumsum(new), words.to_pylist()
        for n in np.unique(lengths).tolist():
            first, last = np.searchsorted(lengths, [n, n + 1])
            left, right = _pairs(all_words[first:last], group[first:last], kinds[first:last], n)
            # Pairs of equal length are found from both sides already.
            longer = pc.utf8_length(words).to_numpy()[first:last][right] > n
            a, b = np.concatenate([left, right[longer]]) + first, np.concatenate([right, left[longer]]) + first
            yield pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), rows["n"].combine_chunks().take(pa.array(b))],
                                             names=["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # A list may go on in the next batch; all before its first word are whole.
            last = [batch[c][-1].as_py() for c in ("length", "kind", "shared")]
            goes_on = pc.and_(pc.and_(pc.equal(batch["length"], last[0]), pc.equal(batch["kind"], last[1])), pc.equal(batch["shared"], last[2]))
            cut = batch.num_rows - goes_on.true_count
            if cut or held and [held[-1][c][-1].as_py() for c in ("length", "kind", "shared")] != last:
                yield from scan(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from scan(pa.Table.from_batches(held))

    length = F.char_length("word")
    lists = counts.select("word", "n", F.explode(F.concat(_thirds(length), _thirds(length - 1))).alias("list")).select("list.*", "word", "n")
    order = ["length", "kind", "shared"]
    return lists.repartition(*order).sortWithinPartitions(*order, "word").mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame, hops: int) -> DataFrame:
    """word, root: where the forms (word, form) lead after up to ``hops``
    steps. Every round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(hops)) if hops > 1 else 0):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return reached


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters, with A-Z lower-cased, of at least
    ``least_length`` letters and ``least_count`` occurrences (n). n_near counts
    the words one edit away. ``form`` is the most frequent of them (ties: the
    first in code-point order) if it occurs at least ``ratio`` times as often,
    else null; ``root`` is the last word that forms lead to, or the word itself.

    Null and empty texts have no words; very long texts and words count whole;
    repeated rows count each time; an empty table gives no rows and other
    columns play no part.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that every step leads to a more frequent word")
    counts = stored(word_counts(docs, least_length, least_count), "spelling-words")
    near = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    words = stored(counts.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "spelling-forms")
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = _roots(words.where("form is not null").select("word", "form"), int(math.log(most, ratio)) + 1)
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
