import random
import time
from itertools import combinations

import pytest

from revlens.llm import passages, suffixes
from revlens.llm.stored import stored


@pytest.fixture
def corpus():
    """{doc_id: text} with a passage of 55 words in 30 documents, one in two,
    a line of 30 words in many, and an edited copy; and who repeats what."""
    rng = random.Random(8)

    def some(n):
        return [f"w{rng.randrange(20000)}" for _ in range(n)]

    texts = {i: some(rng.randrange(60, 300)) for i in range(120)}
    common, pair, line = some(55), some(51), some(30)
    for i in range(30):
        texts[i][20:20] = common
    for i in (40, 41):
        texts[i] += pair
    for i in range(50, 80):
        texts[i][5:5] = line
    texts[100] = list(texts[101])
    for k in range(10, len(texts[100]), 60):
        texts[100][k] = "edited"
    exact = {*range(30), 40, 41, 100, 101}
    return {i: " ".join(t) for i, t in texts.items()} | {200: None, 201: "", 202: "few words"}, exact


def reached(rows):
    return {r[c] for r in rows for c in ("doc_id", "other_doc_id")}


def test_exact_passages(spark, documents, corpus):
    texts, exact = corpus
    docs = documents([*texts.items(), (7, texts[7]), (None, texts[3])])
    rows = suffixes.repeated_passages(docs).collect()
    assert reached(rows) == exact
    for r in rows:
        a, b = texts[r["doc_id"]].split(), texts[r["other_doc_id"]].split()
        (s, e), (u, v) = (r["start_word"], r["end_word"]), (r["other_start_word"], r["other_end_word"])
        assert e - s >= 50 and a[s:e] == b[u:v] and (s == 0 or u == 0 or a[s - 1] != b[u - 1])
        assert e == len(a) or v == len(b) or a[e] != b[v]
    assert suffixes.repeated_passages(docs.limit(0)).count() == 0


def test_longer_passage_behind_a_common_line(spark, documents):
    # Invented words. All documents share 40 words; two of them share 52, or 50
    # with the line at various places in the passage.
    rng = random.Random(3)

    def some(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    texts, pairs = {}, set()
    for g, (before, after) in enumerate([(12, 0), (0, 12), (6, 6), (10, 0), (0, 10), (3, 7), (9, 1)]):
        line, left, right = some(40), some(before), some(after)
        for i in range(40):
            texts[100 * g + i] = [*some(30), *line, *some(30)]
        for i in (7, 31):
            texts[100 * g + i] = [*some(30), *left, *line, *right, *some(30)]
        pairs.add((100 * g + 7, 100 * g + 31))
    rows = suffixes.repeated_passages(documents({i: " ".join(t) for i, t in texts.items()})).collect()
    assert {tuple(sorted((r["doc_id"], r["other_doc_id"]))) for r in rows} == pairs
    assert {r["end_word"] - r["start_word"] for r in rows} == {50, 52}


def test_similar_passages(spark, documents, corpus):
    texts, exact = corpus
    rows = passages.similar_passages(documents([*texts.items(), (7, texts[7])])).collect()
    assert reached(rows) == exact
    assert all(r["similarity"] >= 0.8 for r in rows)
    assert passages.similar_passages(documents(texts).limit(0)).count() == 0


def test_edited_copies_find_the_original(spark, documents):
    # Invented words. With one word changed, a copy is like the original (0.82),
    # but not like a copy with another word changed (0.79 or less).
    original = [f"w{k}" for k in range(55)]
    texts = {0: original} | {k: [*original[:k], f"edit{k}", *original[k + 1:]] for k in range(6, 49)}
    found = reached(passages.similar_passages(documents({i: " ".join(t) for i, t in texts.items()})).collect())
    assert found == set(texts)


def test_pairs_that_few_hash_functions_tell(spark, documents):
    # Invented words, chosen so that three hash functions have no least shingle in common.
    texts = {}
    for g in (7, 90, 197):
        words = [f"g{g}w{k}" for k in range(55)]
        texts |= {g: " ".join(words), 1000 + g: " ".join([*words[:27], f"g{g}edit", *words[28:]])}
    assert reached(passages.similar_passages(documents(texts)).collect()) == set(texts)


def test_short_passages_edited_near_their_ends(spark, documents):
    # Invented words; every pair is 50 words long and differs in one of them.
    texts = {}
    for g, k in enumerate([2, 3, 46, 47]):
        words = [f"p{g}w{i}" for i in range(50)]
        texts |= {g: " ".join(words), 100 + g: " ".join([*words[:k], "edited", *words[k + 1:]])}
    rows = passages.similar_passages(documents(texts)).collect()
    assert reached(rows) == set(texts)
    assert all(r["end_word"] - r["start_word"] == 50 and r["similarity"] >= 0.8 for r in rows)


def test_all_edited_copies_are_linked_to_each_other(spark, documents, monkeypatch):
    # Invented words. Any two copies have 106 of 126 shingles in common (0.84).
    original = [f"w{k}" for k in range(120)]
    texts = {i: " ".join([*original[:k], f"edit{i}", *original[k + 1:]]) for i, k in enumerate(range(6, 114, 9))}
    pairs = set(combinations(texts, 2))
    for block in (1000, 3):
        monkeypatch.setattr(passages, "_BLOCK", block)
        rows = passages.similar_passages(documents(texts)).collect()
        assert {tuple(sorted((r["doc_id"], r["other_doc_id"]))) for r in rows} == pairs


def test_holders_of_a_common_notice_are_chained(spark, documents, monkeypatch):
    # Invented words. The documents have 60 words in common and nothing else.
    rng = random.Random(5)

    def some(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    notice = some(60)
    texts = {i: " ".join([*some(70), *notice, *some(70)]) for i in range(40)}
    for block, most in ((1000, 3), (15, 9)):
        monkeypatch.setattr(passages, "_BLOCK", block)
        rows = passages.similar_passages(documents(texts)).collect()
        assert len(rows) < most * len(texts)
        # The whole notice leads from each document to all others.
        whole = [{r["doc_id"], r["other_doc_id"]} for r in rows if (r["start_word"], r["end_word"], r["similarity"]) == (70, 130, 1)]
        group = {0}
        for _ in texts:
            group = group.union(*(pair for pair in whole if pair & group))
        assert group == set(texts)


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = [files.apply(i).getName() for i in range(files.size())]
        return {n for n in names if n.startswith("shuffle_") and n.endswith(".data")}

    before = shuffled()
    rows = stored(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 1000
