import random

import numpy as np

from revlens.llm import toxicity, vectors


def test_nearest_vectors_against_all_pairs(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(9)
    rows = [(i, (rng.normal(size=8) + (i % 5) * 2).tolist()) for i in range(900)]
    rows += [(1000 + i, [1.0] * 8) for i in range(600)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [1.0, None] * 4), (2003, [float("nan")] * 8), (2004, [1.0]), (2005, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, leaf string")
    found = {}
    for r in vectors.nearest(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    assert set(found) == {i for i in ids.tolist() if i % 50 == 0}
    hits = 0
    for query, near in found.items():
        score = np.round(unit @ unit[ids == query][0], 12)
        score[ids == query] = -2
        best = ids[np.lexsort((ids, -score))[:5]].tolist()
        hits += len({i for i, _ in near} & set(best))
        assert all(abs(s - score[ids == i][0]) < 1e-9 for i, s in near) and len(near) == 5
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[1000]] == [1001, 1002, 1003, 1004, 1005]
    assert vectors.nearest(table.limit(0), F.lit(True)).count() == 0
    few = table.where("vec_id in (0, 1, 2)")
    assert vectors.nearest(few, F.col("vec_id") == 0).count() == 2


def test_toxicity_on_held_out_texts(spark, documents):
    # Invented insults: stems that also occur with endings never seen in training.
    rng = random.Random(10)

    def text(toxic):
        words = ["".join(rng.choices(["an", "er", "ti", "on", "sh"], k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 200))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["grobzak", "miffel"]) + rng.choice(["", "an", "sh", "ti"])
        return " ".join(words)

    labels = {i: int(i % 4 == 0) for i in range(900)}
    docs = documents({i: text(t) for i, t in labels.items()})
    known = spark.createDataFrame([(i, t) for i, t in labels.items() if i < 600] + [(1, None), (None, 1)], "doc_id long, toxic int")
    network = toxicity.fit(docs, known)
    odd = documents([(None, None), (1000, ""), (1001, "123"), (1002, "an er " * 20000)])
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs.where("doc_id >= 600").unionByName(odd), network).collect()}
    right = sum((found[i] >= 0.5) == labels[i] for i in range(600, 900))
    assert right >= 285 and all(0 <= s <= 1 for s in found.values()) and found[1000] < 0.5
    assert toxicity.fit(docs, known.limit(0)) is None
    assert toxicity.score(docs.limit(0), None).count() == 0
