import random
import zlib
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from revlens.llm import bestfit
from revlens.llm.tokens import tokenizer_json

NAME = "word_bpe_49k.json"


def fewest_bins(sizes, capacity):
    """The exact optimum, by trying all ways to fill bins."""
    best = len(sizes)

    def fill(i, bins):
        nonlocal best
        if len(bins) >= best and i < len(sizes):
            return
        if i == len(sizes):
            best = min(best, len(bins))
            return
        for b in {room: k for k, room in enumerate(bins) if room >= sizes[i]}.values():
            fill(i + 1, [*bins[:b], bins[b] - sizes[i], *bins[b + 1:]])
        fill(i + 1, [*bins, capacity - sizes[i]])

    fill(0, [])
    return best


def test_bound_lies_between_the_volume_and_the_optimum():
    rng = random.Random(1)
    tight = 0
    for _ in range(150):
        sizes = np.array([rng.randint(1, 24) for _ in range(rng.randint(1, 8))])
        optimum, bound = fewest_bins(sorted(sizes.tolist(), reverse=True), 24), bestfit.lower_bound(sizes, 24)
        bins, _, left = bestfit.best_fit_decreasing(sizes, 24)
        assert -(-sizes.sum() // 24) <= bound <= optimum <= len(left) == len(set(bins))
        tight += bound == optimum
    assert tight > 130
    # Volume alone would allow two bins, but no two of these fit together.
    assert bestfit.lower_bound(np.array([13, 13, 13]), 24) == 3
    assert bestfit.lower_bound(np.zeros(0, int), 24) == 0


def check(pieces, texts, length):
    """Every id lies in one place and no sequence overflows; returns the number of sequences."""
    plain, fill, seen = Tokenizer.from_str(tokenizer_json(NAME)), {}, {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
        seen.setdefault(r["doc_id"], []).append(r)
    assert max(fill.values()) <= length
    for doc, text in texts.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in seen.pop(doc)) == [
            (i, a, len(ids[a:a + length]), zlib.crc32(np.array(ids[a:a + length], "<u4").tobytes())) for i, a in enumerate(range(0, len(ids), length))]
    assert not seen
    return len(fill)


def test_documents_fill_as_few_sequences_as_the_bound_allows(spark, documents):
    rng = random.Random(2)
    texts = {1: None, 2: "", 3: "é ×", 4: "one two " * 900} | {i: " ".join(rng.choices(["one", "two", "three."], k=rng.randrange(1, 90))) for i in range(10, 400)}
    docs = documents(texts)
    pieces = bestfit.token_pieces(docs, tokenizer_json(NAME), end_id=1, length=128)
    sizes = np.array([r["length"] for r in pieces.select("length").collect()])
    least = bestfit.lower_bound(sizes, 128)
    # Partitions of few documents leave gaps; exchanges close most of them.
    for per_partition, allowed in ((120, 1.03 * least), (100_000, least)):
        placed = bestfit.place(pieces, 128, per_partition)
        assert check(placed.collect(), texts, 128) <= allowed
    made = {r["sequence_id"]: r["ids"] for r in bestfit.sequences(pieces, placed).collect()}
    assert sum(map(len, made.values())) == sizes.sum()
    first = placed.where("doc_id = 10").first()
    assert made[first["sequence_id"]][first["offset"] + first["length"] - 1] == 1


def test_repeated_rows_are_packed_each_and_an_empty_table_gives_none(spark, documents):
    docs = documents([(1, "a b"), (1, "a b"), (None, "c")])
    rows = bestfit.place(bestfit.token_pieces(docs, tokenizer_json(NAME), length=64), 64).collect()
    assert sorted((r["doc_id"] or 0) for r in rows) == [0, 1, 1]
    assert len({r["sequence_id"] for r in rows}) == 1
    assert bestfit.place(bestfit.token_pieces(docs.limit(0), tokenizer_json(NAME))).count() == 0
