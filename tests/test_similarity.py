import os

import pytest

from revlens import jobs
from revlens.operators import similarity


def _brute_pairs(texts, threshold=0.8):
    sets = {i: set(similarity.shingle_set(t)) for i, t in texts.items()}
    sets = {i: s for i, s in sets.items() if s}
    index = {}
    for i, s in sets.items():
        for sh in s:
            index.setdefault(sh, set()).add(i)
    cands = set()
    for ids in index.values():
        ids = sorted(ids)
        for x in range(len(ids)):
            for y in range(x + 1, len(ids)):
                cands.add((ids[x], ids[y]))
    out = {}
    for a, b in cands:
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if sim >= threshold:
            out[(a, b)] = sim
    return out


def test_shingles_follow_the_word_rules():
    assert similarity.shingle_set("one two three four") == []
    assert similarity.shingle_set(None) == []
    # NFD and NFC spellings, case and spacing give the same shingles.
    a = similarity.shingle_set("Café ONE two  three\tfour")
    b = similarity.shingle_set("café one two three four")
    assert a == b == ["café one two three four"]


def test_hand_made_pairs(spark):
    base = "the soup was hot and the bread was fresh and the staff were kind to us all evening long"
    rows = [
        ("r1", base),
        ("r2", base),                                  # exact copy
        ("r3", base.replace("evening long", "evening long!")),   # one shingle differs
        ("r4", base.upper()),                          # case only
        ("r5", "completely different words that share nothing with the others at all here"),
        ("r6", "too short"),
        ("r7", None),
    ]
    df = spark.createDataFrame(rows, "review_id string, text string")
    got = {(r.review_id_a, r.review_id_b): r.similarity
           for r in similarity.near_duplicate_pairs(df, "review_id", "text").collect()}
    want = _brute_pairs(dict(rows))
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_recall_and_precision_against_brute_force(spark, data_root, sf):
    from revlens.plans import quality
    from oracle import duck
    folder = os.path.join(data_root, sf)
    texts = dict(duck(folder).sql(f"SELECT review_id, text FROM ({quality.CURRENT_REVIEWS_SQL})").fetchall())
    want = _brute_pairs(texts)
    got = {(r.review_id_a, r.review_id_b): r.similarity for r in jobs.review_near_duplicates(spark, folder).collect()}
    assert len(got) == len(set(got))
    for k, v in got.items():
        assert k in want and abs(v - want[k]) < 1e-12
    assert len(got) >= 0.9 * len(want)
