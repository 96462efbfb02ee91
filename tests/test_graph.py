import os
import re

import numpy as np
import pytest

from revlens import jobs
from revlens.operators import graph


def _brute_components(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for i in ids:
        comp.setdefault(find(i), []).append(i)
    out = {}
    for members in comp.values():
        least = min(members)
        for m in members:
            out[m] = (least, len(members))
    return out


def _users_edges(spark, folder):
    users = spark.read.parquet(os.path.join(folder, "users.parquet")).select("user_id", "friends").collect()
    ids = sorted({u.user_id for u in users if u.user_id is not None})
    known = set(ids)
    edges = {(u.user_id, f) for u in users if u.user_id for f in (u.friends or []) if f in known and f != u.user_id}
    return ids, sorted(edges)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_components_match_union_find(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    ids, edges = _users_edges(spark, folder)
    want = _brute_components(ids, edges)
    got = {r.user_id: (r.component, r.size) for r in jobs.friend_components(spark, folder).collect()}
    assert got == want


def test_components_long_chain(spark):
    # A path graph needs many label hops; pointer jumping must still settle it.
    ids = [f"v{i:03d}" for i in range(64)]
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame([(ids[i + 1], ids[i]) for i in range(63)] + [("v010", "v010")], "src string, dst string")
    got = {r.id: (r.component, r.size) for r in graph.connected_components(v, e.where("src != dst")).collect()}
    assert set(got.values()) == {("v000", 64)}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_pagerank_matches_dense_solution(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    ids, edges = _users_edges(spark, folder)
    index = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for a, _ in edges:
        out[index[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[index[b], index[a]] += 1.0 / out[index[a]]
    dangling = out == 0
    # Solve (I - d M - d/n * 1 * dangling^T) r = (1 - d)/n * 1 exactly.
    a_mat = np.eye(n) - 0.85 * m - 0.85 / n * np.outer(np.ones(n), dangling.astype(float))
    r = np.linalg.solve(a_mat, np.full(n, 0.15 / n))
    got = {row.user_id: row.rank for row in jobs.friend_influence_rank(spark, folder).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1) < 1e-9
    for u, i in index.items():
        assert abs(got[u] - r[i]) <= 1e-8 * r[i], u


def test_rounds_know_vertices_by_number(spark, capfd):
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    ranks = graph.pagerank(vertices, edges)
    assert {r["id"] for r in ranks.collect()} == {"a", "b", "c"}
    capfd.readouterr()
    ranks.explain()
    # L marks a whole number.
    assert re.search(r"\[id#\d+L,", capfd.readouterr().out)
