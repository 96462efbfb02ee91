import os
import random

from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import recommend
from revlens.tables import load


def test_recommended_businesses_please_later(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rated = load(spark, folder).review_texts.where("user_id is not null and business_id is not null and stars is not null")
    known, later = rated.where("date is null or date < '2020'"), rated.where("date >= '2020'")
    found = jobs.member_recommendations(spark, folder).cache()
    hits = later.join(found, ["user_id", "business_id"]).agg(F.count("*"), F.avg("stars")).first()
    assert hits[0] >= 50 and hits[1] >= later.agg(F.avg("stars")).first()[0] + 0.3
    assert found.join(known, ["user_id", "business_id"]).isEmpty()
    rows = {}
    for r in found.collect():
        rows.setdefault(r["user_id"], []).append((r["rank"], -r["predicted_stars"], r["business_id"]))
    assert rows.keys() == {r[0] for r in known.select("user_id").distinct().collect()}
    for ranked in rows.values():
        ranked.sort()
        assert [r for r, _, _ in ranked] == list(range(1, 11)) and len({b for _, _, b in ranked}) == 10
        assert [s for _, s, _ in ranked] == sorted(s for _, s, _ in ranked)


def test_few_businesses_and_rows_that_lack_a_value(spark, monkeypatch):
    # Small blocks, so that the members and businesses lie in several.
    monkeypatch.setattr(recommend, "MEMBERS", 3)
    monkeypatch.setattr(recommend, "BUSINESSES", 13)
    rng = random.Random(1)
    rows = [(f"u{u}", f"b{b}", rng.randint(1, 5)) for u in range(8) for b in range(14) if rng.random() < 0.4 or b == u]
    rows += [("u1", "b1", 2), (None, "b1", 3), ("u1", None, 3), ("u99", "b99", None)]
    table = spark.createDataFrame(rows, "user_id string, business_id string, stars long")
    seen = {(u, b) for u, b, s in rows if u and b and s}
    businesses = {b for _, b in seen}
    found = recommend.recommend(table, k=12).collect()
    for user in {u for u, _ in seen}:
        fresh = {b for b in businesses if (user, b) not in seen}
        got = {r["business_id"] for r in found if r["user_id"] == user}
        assert got <= fresh and len(got) == min(12, len(fresh))
    assert recommend.recommend(table.limit(0)).count() == 0
