import pytest

from revlens import jobs
from revlens.plans import quality

from oracle import duck

FOLDERS = ["odd", "sf0.01", "sf0.1"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def test_distinct_reviewers_within_bounds(spark, folder):
    exact = dict(duck(folder).sql("""
        SELECT b.city, count(DISTINCT r.user_id) FROM review r JOIN business b ON r.business_id = b.business_id
        GROUP BY b.city""").fetchall())
    got = {r.city: r.reviewers for r in jobs.approx_distinct_reviewers_by_city(spark, folder).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        if n <= 100:
            assert got[city] == n, city
        else:
            assert abs(got[city] - n) <= 0.05 * n, city


def test_heavy_hitters_within_bounds(spark, folder):
    con = duck(folder)
    total = con.sql("SELECT count(*) FROM review").fetchall()[0][0]
    exact = dict(con.sql("SELECT business_id, count(*) FROM review WHERE business_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.business_id: r.reviews for r in jobs.approx_heavy_hitter_businesses(spark, folder).collect()}
    for b, n in exact.items():
        if n >= 0.01 * total:
            assert b in got
        if n < 0.009 * total:
            assert b not in got
    for b, est in got.items():
        assert abs(est - exact[b]) <= 0.001 * total


def test_quantiles_within_rank_bounds(spark, folder):
    con = duck(folder)
    values = {}
    sql = f"""
      WITH c AS ({quality.CURRENT_REVIEWS_SQL}),
      b AS (SELECT * FROM (SELECT business_id, state, row_number() OVER (PARTITION BY business_id
              ORDER BY review_count DESC NULLS LAST, state DESC NULLS LAST) AS rn FROM business) WHERE rn = 1)
      SELECT b.state, c.useful FROM c JOIN b ON c.business_id = b.business_id WHERE c.useful IS NOT NULL"""
    for state, useful in con.sql(sql).fetchall():
        values.setdefault(state, []).append(useful)
    got = {r.state: r for r in jobs.approx_useful_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[state]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            # The share of values v covers, [(lo - 1) / n, hi / n], meets q +/- 0.01.
            assert (lo - 1) / n <= q + 0.01 + 1e-12 and hi / n >= q - 0.01 - 1e-12, (state, q, v)
