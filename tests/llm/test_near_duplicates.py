import random

import xxhash

from revlens.llm import simhash
from revlens.llm.components import component_of


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Least member of each group, by trying all pairs."""
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in prints}


def test_groups_match_all_pairs(spark, documents):
    rng = random.Random(3)
    base = [f"w{rng.randrange(300)}" for _ in range(90)]
    texts = {1: None, 2: "", 3: " \n", 4: "One", 5: "one", 6: "one two", 7: "É Straße é", 8: "x " * 5000}
    for i in range(10, 60):
        words = list(base)
        words[rng.randrange(90)] = f"w{i}"
        texts[i] = " ".join(words)
    for i in range(60, 90):
        texts[i] = " ".join(f"v{rng.randrange(50)}" for _ in range(rng.randrange(1, 40)))
    docs = documents(texts)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs.unionByName(docs.where("doc_id = 10"))).collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == groups(prints, 2)
    kept = simhash.one_per_group(docs.unionByName(docs.where("doc_id = 10")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups(prints, 2).values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_join_the_same_groups_at_other_distances(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {c ^ sum({1 << rng.randrange(12) for _ in range(3)}) for c in centres for _ in range(25)}
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in enumerate(sorted(prints))}
    table = spark.createDataFrame([(p,) for p in signed.values()], "fp long")
    for distance in (1, 3):
        linked = {r["node"]: r["component"] for r in component_of(simhash.fingerprint_links(table, distance)).collect()}
        expected = groups({p: p % (1 << 64) for p in signed.values()}, distance)
        assert {p: linked.get(p, p) for p in signed.values()} == expected
