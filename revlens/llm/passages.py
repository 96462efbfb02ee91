"""Near-duplicate passages with compact windows.

Under one hash function, all subsequences of a text with the same least shingle
form a compact window: the stretch around that shingle up to the next smaller
hash on either side. These windows are the nodes of the Cartesian tree over the
hashes, and only those as long as a passage matter, so a text has few. Windows
of two documents with the same least hash may hold similar passages; where the
windows of enough hash functions overlap, the passages are compared exactly.

Windows whose least hash occurs in one document only are dropped at once. Equal
windows are linked in sorted order. One of each kind then meets all others with
the same least hash, and is linked to every one that has enough shingles in common
with it. Where all that they have in common is one equal text, as with a notice in
otherwise different documents, each holder of that text is linked to the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.repeats import SHINGLE, compare, keyed, neighbour_links, window_minima
from revlens.llm.stored import stored
from revlens.llm.textcols import Words, mix, text_slices

# Two passages of similarity 0.8 share the least shingle of at least one of four
# hash functions in 998 of 1,000 cases. More may not be asked of one pair of
# documents: each function can let another copy stand for an equal window.
HASHES, ENOUGH = 4, 1
# A place packs the least shingle's position and how far its window reaches to
# either side; a reach is stored up to _REACH, far beyond what one comparison needs.
_REACH = (1 << 14) - 1
# Windows with one least hash are compared in blocks of about so many, so that a
# very common one spreads over tasks.
_BLOCK = 1000
# So many different shingles of a block are counted at once.
_COLUMNS = 4096
# About so many links are looked at together, and so many pairs word by word.
_LINKS, _PAIRS = 1 << 18, 1 << 14


def _pack(at: np.ndarray, left: np.ndarray, right: np.ndarray, function: int) -> np.ndarray:
    return ((at << 14 | np.minimum(left, _REACH)) << 14 | np.minimum(right, _REACH)) << 2 | function


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return place >> 30, place >> 16 & _REACH, place >> 2 & _REACH, place & 3


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, reach to the left, reach to the right) of all Cartesian tree
    nodes that span at least ``least`` places; a value of 0 ends a text.

    Such a node is the least of ``least`` neighbours, and so is the smaller
    value that bounds it, so the stack only sees those positions.
    """
    at = np.union1d(window_minima(values, least), np.flatnonzero(values == 0))
    kept = values[at].tolist()
    places, stack = at.tolist(), []
    low, high = [-1] * len(places), [len(values)] * len(places)
    for i, v in enumerate(kept):
        while stack and kept[stack[-1]] > v:
            high[stack.pop()] = places[i]
        if stack:
            low[i] = places[stack[-1]]
        stack.append(i)
    left, right = at - np.array(low, np.int64) - 1, np.array(high, np.int64) - at - 1
    wide = (left + right + 1 >= least) & (values[at] > 0)
    return at[wide], left[wide], right[wide]


def shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, sorted by value, whose value occurs in several docs."""
    rest, known = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        value, doc = batch["value"].to_numpy(), batch["doc"].to_numpy()
        starts = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        size = np.diff(starts, append=len(value))
        several = np.logical_or.reduceat(doc != np.repeat(doc[starts], size), starts)
        several[0] |= known is not None and value[0] == known
        # The last value may go on in the next batch.
        known = value[-1] if several[-1] else None
        rest = None if several[-1] else batch.slice(int(starts[-1]))
        yield batch.filter(pa.array(np.repeat(several, size)))


def fewest_distinct(values: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """How many different values the ``width`` places from each place on hold."""
    n = len(values)
    order = np.lexsort((values, text))
    again = (values[order[1:]] == values[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    before = np.full(n, -1)
    before[order[1:][again]] = order[:-1][again]
    # A place counts for all stretches that begin after the same value's last place.
    at = np.arange(n)
    change = np.bincount(np.maximum(np.maximum(before + 1, at - width + 1), 0), minlength=n + 1)
    change[1:] -= 1
    return np.cumsum(change)[:n]


def alike_windows(group: np.ndarray, words: np.ndarray, ends: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs of windows of one ``group`` that may hold a similar passage, and
    how many different shingles they have in common; whole groups at a time.

    ``words`` are the shingle hashes of all windows, which end at ``ends``;
    windows of a group are neighbours. A passage in a window has at least
    ``needed`` shingles in common with one like it, so that no pair is left out.
    """
    size = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(size)), size)
    key = group[owner] << 32 | words.view(np.uint32).astype(np.int64)
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    fresh = np.append(True, key[1:] != key[:-1])
    distinct = fresh | np.append(True, owner[1:] != owner[:-1])
    fresh, owner = fresh[distinct], owner[distinct]
    # Only shingles of several windows count.
    code = np.cumsum(fresh) - 1
    held = np.bincount(code)[code] > 1
    owner, code = owner[held], code[held]
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    parts = np.searchsorted(group[owner], group[edges[:-1]]).tolist() + [len(owner)]
    found, waiting = [], 0
    for s, e, low, high in zip(edges.tolist(), edges[1:].tolist(), parts, parts[1:], strict=False):
        if e - s < 2 or low == high:
            continue
        row, column = owner[low:high] - s, code[low:high] - code[low]
        if e - s == 2:
            common = np.array([[0, len(row) // 2], [0, 0]])
        else:
            common = np.zeros((e - s, e - s), np.float32)
            column = np.cumsum(np.diff(column, prepend=0) > 0)
            cuts = np.searchsorted(column, np.arange(0, int(column[-1]) + 1 + _COLUMNS, _COLUMNS)).tolist()
            for u, v in zip(cuts, cuts[1:], strict=False):
                holds = np.zeros((e - s, int(column[v - 1] - column[u]) + 1), np.float32)
                holds[row[u:v], column[u:v] - column[u]] = 1
                common += holds @ holds.T
        i, j = np.nonzero(np.triu((common > 0) & (common >= np.minimum(needed[s:e, None], needed[None, s:e])), 1))
        found.append((i + s, j + s, common[i, j].astype(np.int64)))
        waiting += len(i)
        if waiting >= _LINKS:
            yield tuple(np.concatenate(c) for c in zip(*found, strict=True))
            found, waiting = [], 0
    if waiting:
        yield tuple(np.concatenate(c) for c in zip(*found, strict=True))


def next_holders(i: np.ndarray, j: np.ndarray, common: np.ndarray, around: np.ndarray, left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    """Which of the pairs ``i`` < ``j`` to keep, so that windows with nothing but
    one equal text in common are linked only to the next holder of that text.

    ``around`` has a window's shingles in a row, with the least one in the middle
    and ``left`` and ``right`` others beside it. Between two holders that are not
    linked stand others with the same text or more of it, each linked to the next.
    Texts that repeat themselves may be alike far beyond a window, so that their
    pairs are all kept.
    """
    before, after = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
    middle, alone = around.shape[1] // 2, np.zeros(len(i), bool)
    for k in range(0, len(i), _PAIRS):
        part = slice(k, k + _PAIRS)
        x, y = i[part], j[part]
        differs = around[x] != around[y]
        for reach, side, limit in ((before, differs[:, middle - 1::-1], left), (after, differs[:, middle + 1:], right)):
            first = np.where(side.any(axis=1), side.argmax(axis=1), side.shape[1])
            reach[part] = np.minimum(first, np.minimum(limit[x], limit[y]))
        long = np.flatnonzero((before[part] + after[part] + 1 >= least) & (common[part] == before[part] + after[part] + 1))
        place = np.arange(-middle, middle + 1)
        inside = (place >= -before[part][long, None]) & (place <= after[part][long, None])
        text = np.sort(np.where(inside, around[x[long]], around[x[long], middle, None]), axis=1)
        alone[k + long] = (text[:, 1:] != text[:, :-1]).sum(axis=1) + 1 == common[part][long]
    at = np.flatnonzero(alone)
    text = before[at] << 16 | after[at]
    keep = ~alone
    nearest = np.ones(len(at), bool)
    for holder, other in ((i[at], j[at]), (j[at], -i[at])):
        order = np.lexsort((other, text, holder))
        again = (holder[order[1:]] == holder[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        nearest[order[1:][again]] = False
    keep[at[nearest]] = True
    return keep


def window_links(docs: DataFrame, kept: DataFrame, least: int, similarity: float) -> DataFrame:
    """a, a_place, b, b_place: links between windows of ``kept`` (value, doc,
    place, copy) with the same value that may hold a similar passage.

    Windows with the same ``copy`` are equal. They are linked in sorted order,
    and one of each kind is linked to every other kind that is like it.
    """
    kinds = stored(kept.groupBy("value", "copy").agg(
        F.min(F.struct("doc", "place")).alias("one"), F.max(F.struct("doc", "place")).alias("last")).select(
        "value", "one.doc", "one.place", F.col("last.doc").alias("last_doc"), F.col("last.place").alias("last_place")), "window-kinds")
    crowds = kinds.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc").alias("low"), F.max("last_doc").alias("high")).where(
        "n > 1 and low <> high").select("value", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"))
    fields = ["value", "place", "last_doc", "last_place", "blocks"]
    wanted = stored(kinds.join(crowds, "value").groupBy("doc").agg(F.collect_list(F.struct(*fields)).alias("w")).select(
        "doc", *(f"w.{c}" for c in fields)), "windows-wanted")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part["text"])
            hashes = (words.shingle_hashes(SHINGLE) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            n = np.diff(part["value"].offsets.to_numpy())
            columns = {c: part[c].flatten() for c in fields}
            at, left, right, _ = _unpack(columns["place"].to_numpy())
            first, last = np.repeat(words.first[:-1], n), np.repeat(words.first[1:] - SHINGLE + 1, n)
            at = at + first
            # A passage lies in the window, but what is around it tells whether more is alike.
            low, high = np.maximum(at - least + 1, first), np.minimum(at + least, last)
            inside = np.stack([at - np.minimum(left, least - 1), at + np.minimum(right, least - 1) - least + 2], axis=1)
            columns["doc"] = part["doc"].take(pa.array(np.repeat(np.arange(len(n)), n)))
            fewest = np.append(fewest_distinct(hashes, words.text_of(), least), least)
            columns["left"], columns["fewest"] = pa.array(at - low), pa.array(np.minimum.reduceat(fewest, inside.ravel())[::2])
            columns["words"] = pa.array([hashes[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    fetched = keyed(docs).join(wanted, "doc").dropDuplicates(["doc"]).select("doc", "text", *fields).mapInArrow(
        fetch, "value long, place long, last_doc long, last_place long, blocks int, doc long, left long, fewest long, words binary").withColumn(
        "block", F.pmod(F.xxhash64("doc"), "blocks"))
    # Every two blocks of a value meet in a cell of their own.
    cells = fetched.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "cell", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]).combine_chunks() if rest or batch else None
            if table is None:
                return
            value, cell = table["value"].to_numpy(), table["cell"].to_numpy()
            new = np.append(True, (value[1:] != value[:-1]) | (cell[1:] != cell[:-1]))
            # The last cell may go on in the next batch.
            if batch is not None:
                last = int(np.flatnonzero(new)[-1])
                rest, table, new = table.slice(last).combine_chunks().to_batches()[0], table.slice(0, last), new[:last]
                if not last:
                    continue
            words = table["words"].to_pylist()
            size, words = np.array([len(w) // 4 for w in words]), np.frombuffer(b"".join(words), np.int32)
            ends, left = np.cumsum(size), table["left"].to_numpy()
            around = np.zeros((len(size), 2 * least - 1), np.int32)
            around[np.repeat(np.arange(len(size)), size), np.arange(len(words)) - np.repeat(ends - size + left - least + 1, size)] = words
            block, own = table["block"].to_numpy(), table["block"].to_numpy() == table["other"].to_numpy()
            doc, place, last_doc, last_place = (table[c].to_numpy() for c in ("doc", "place", "last_doc", "last_place"))
            number = np.unique(doc, return_inverse=True)[1]
            for i, j, common in alike_windows(np.cumsum(new), words, ends, similarity * table["fewest"].to_numpy()):
                # Windows of one block meet in that block's own cell only.
                met = own[i] | (block[i] != block[j])
                i, j, common = i[met], j[met], common[met]
                kept = next_holders(i, j, common, around, left, size - left - 1, least)
                # Two documents are linked by all their windows here, so that the whole passage is compared.
                pair = number[i] << 32 | number[j]
                kept = np.isin(pair, pair[kept])
                x, y = i[kept], j[kept]
                # Of kinds that begin with the same document, each in turn is taken from another.
                same = doc[x] == doc[y]
                far_y, turn = same & (last_doc[y] != doc[x]), same & (last_doc[x] != doc[y])
                a, a_place, b, b_place = (np.concatenate([c, d[turn]]) for c, d in (
                    (doc[x], last_doc[x]), (place[x], last_place[x]),
                    (np.where(far_y, last_doc[y], doc[y]), doc[y]), (np.where(far_y, last_place[y], place[y]), place[y])))
                apart = a != b
                yield pa.RecordBatch.from_arrays([pa.array(c[apart]) for c in (a, a_place, b, b_place)], names=["a", "a_place", "b", "b_place"])

    # The rows are small but take long to compare, so Spark may not merge them into few tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = stored(cells.drop("blocks").repartition(tasks, "value", "cell").sortWithinPartitions("value", "cell", "block", "doc", "place").mapInArrow(
        link, "a long, a_place long, b long, b_place long"), "window-links")
    same = neighbour_links(kept.select(F.col("copy").alias("value"), "doc", "place"))
    # Both directions of a pair are one.
    turned = F.col("a") > F.col("b")
    return same.unionByName(met).select(*(F.when(turned, x).otherwise(y).alias(name) for name, x, y in (
        ("a", F.col("b"), F.col("a")), ("a_place", F.col("b_place"), F.col("a_place")),
        ("b", F.col("a"), F.col("b")), ("b_place", F.col("a_place"), F.col("b_place")))))


def similar_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``least_words`` words or more that occur in two
    documents with at least ``similarity`` of their five-word shingles in
    common: doc_id, start_word, end_word, other_doc_id, other_start_word,
    other_end_word, similarity.

    Every two different texts of a passage are returned as a pair. Where several
    documents hold the same text, each is paired with the next one, and one of
    them stands for all in pairs with other texts; this also holds for an equal
    passage in documents that have nothing else in common around it. Null and
    short texts repeat nothing; repeated rows count once; rows without a doc_id
    take no part; an empty table gives no rows and other columns play no part.
    """
    least = least_words - SHINGLE + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part["text"])
            hashes, whole, text_of = words.shingle_hashes(SHINGLE), words.shingle_starts(SHINGLE), words.text_of()
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            for f in range(HASHES):
                values = np.where(whole, mix(hashes + np.uint64(f + 1)) | np.uint64(1), np.uint64(0))
                at, left, right = compact_windows(values, least)
                text = text_of[at]
                around = sums[at + np.minimum(right, least - 1) + 1] - sums[at - np.minimum(left, least - 1)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(values[at].view(np.int64)), part["doc"].take(pa.array(text)),
                    pa.array(_pack(at - words.first[text], left, right, f)), pa.array(mix(around ^ values[at]).view(np.int64)),
                ], names=["value", "doc", "place", "copy"])

    columns = "value long, doc long, place long, copy long"
    kept = stored(keyed(docs).select("doc", "text").mapInArrow(windows, columns).repartition("value").sortWithinPartitions("value").mapInArrow(
        shared_windows, columns), "compact-windows")

    def regions(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Stretches where windows of enough hash functions overlap in both
        documents, joined where they touch."""
        found: list[list[int]] = []
        # Most documents share a few windows, for which plain numbers are faster than arrays.
        for place, other in sorted(set(zip(a.tolist(), b.tolist(), strict=True))):
            (at, *reach, function), (other_at, *other_reach, _) = _unpack(place), _unpack(other)
            left, right = map(min, reach, other_reach)
            if left + right + 1 < least * similarity:
                continue
            low, high, other_low, other_high, bit = at - left, at + right + 1, other_at - left, other_at + right + 1, 1 << function
            for r in reversed(found[-8:]):
                if min(high, r[1]) - max(low, r[0]) >= least // 2 and min(other_high, r[3]) - max(other_low, r[2]) >= least // 2:
                    r[:] = min(low, r[0]), max(high, r[1]), min(other_low, r[2]), max(other_high, r[3]), r[4] | bit
                    break
            else:
                found.append([low, high, other_low, other_high, bit])
        return [tuple(r[:4]) for r in found if r[4].bit_count() >= ENOUGH]

    def alike(x: list[int], y: list[int]) -> float:
        # For passages of some hundred words, sets are faster than sorted arrays.
        p, q = set(x), set(y)
        shared = len(p & q)
        return shared / (len(p) + len(q) - shared)

    def matches(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """The largest passages around common shingles whose sets of shingles
        are similar enough."""
        distinct, first = np.unique(y, return_index=True)
        if not len(distinct):
            return []
        near = np.minimum(np.searchsorted(distinct, x), len(distinct) - 1)
        common = np.flatnonzero(distinct[near] == x)
        if not len(common):
            return []
        other = first[near[common]]
        gaps = np.maximum(np.diff(common), np.abs(np.diff(other)))
        # Where no shingle repeats, places can be counted instead of shingles.
        x, y = x.tolist(), y.tolist()
        single = len(distinct) == len(y) and len(set(x)) == len(x)
        found, open_runs = [], [(0, len(common))]
        while open_runs:
            low, high = open_runs.pop()
            s, e = int(common[low]), int(common[high - 1]) + 1
            if e - s < least * similarity or single and high - low < least * similarity**2:
                continue
            u, v = int(other[low:high].min()), int(other[low:high].max()) + 1
            score = (high - low) / (e - s + v - u - high + low) if single else alike(x[s:e], y[u:v])
            if score >= similarity:
                # A short one takes in the words next to it, on the side where it stays most similar.
                short = max(least - max(e - s, v - u), 0)
                spans = [(max(s - n, 0), min(e + short - n, len(x)), max(u - n, 0), min(v + short - n, len(y))) for n in range(short + 1)]
                whole = [(alike(x[a:b], y[c:d]), a, b, c, d) for a, b, c, d in spans if max(b - a, d - c) >= least]
                score, *span = max(whole, default=(0.0,))
                if score >= similarity:
                    found.append((*span, score))
            elif high - low > 1:
                # Part at the widest gap on either side, and try both parts.
                cut = low + 1 + int(gaps[low:high - 1].argmax())
                open_runs += [(low, cut), (cut, high)]
        return found

    return compare(docs, window_links(docs, kept, least, similarity), regions, matches)
