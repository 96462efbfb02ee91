import math
import random

import pytest
from oracle import assert_same

from revlens import jobs
from revlens.plans import competitors

BUSINESS = "business_id string, is_open long, latitude double, longitude double, categories string"


def nearest(rows, k=5):
    """By comparing all pairs."""
    found = {}
    for a, _, lat_a, lon_a, cats_a in rows:
        others = []
        for b, _, lat_b, lon_b, cats_b in rows:
            if a != b and {c.strip() for c in cats_a.split(",")} & {c.strip() for c in cats_b.split(",")}:
                p, q = ([math.cos(math.radians(y)) * math.cos(math.radians(x)), math.cos(math.radians(y)) * math.sin(math.radians(x)), math.sin(math.radians(y))]
                        for y, x in ((lat_a, lon_a), (lat_b, lon_b)))
                others.append((round(2 * 6371 * math.asin(min(1, math.dist(p, q) / 2)), 6), b))
        if others:
            found[a] = sorted(others)[:k]
    return found


@pytest.mark.parametrize("table", ["small", "odd"])
def test_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same(jobs.nearest_competitors(spark, folder), folder, competitors.NEAREST_COMPETITORS_SQL)


def test_places_anywhere_and_crowded_ones_match_all_pairs(spark):
    rng = random.Random(3)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(10 + rng.gauss(0, 1e-3), 179.9999 + rng.uniform(0, 1e-4)) for _ in range(40)]  # Either side of the meridian.
    places += [(10 + rng.gauss(0, 1e-3), -179.9999 - rng.uniform(0, 1e-4)) for _ in range(40)]
    places += [(90.0, 5.0), (89.9999, -170.0), (-90.0, 0.0), (10.5, 179.0), (-12.0, 179.0)]
    places += [(48.0, 9.0)] * 30 + [(48.0, 9.001)]
    rows = [(f"b{i:03d}", 1, lat, lon, "Food" if i % 3 else " Food , Bars") for i, (lat, lon) in enumerate(places)]
    rows += [("rare1", 1, 0.0, 0.0, "Rare"), ("rare2", 1, 0.0, 180.0, "Rare,Rare"), ("alone", 1, 1.0, 1.0, "Alone")]
    found = {}
    table = spark.createDataFrame(rows + [("shut", 0, 48.0, 9.0, "Food"), ("nowhere", 1, float("nan"), 9.0, "Food"), ("off", 1, 91.0, 9.0, "Food")], BUSINESS)
    for r in competitors.nearest_competitors(table).collect():
        found.setdefault(r["business_id"], {})[r["rank"]] = (round(r["distance_km"], 6), r["competitor_id"])
    expected = nearest(rows)
    assert found.keys() == expected.keys()
    for business, others in expected.items():
        got = [found[business][i + 1] for i in range(len(others))]
        assert [d for d, _ in got] == pytest.approx([d for d, _ in others], abs=2e-4)
        if business in ("b150", "rare1"):
            assert [b for _, b in got] == [b for _, b in others]
    assert competitors.nearest_competitors(table.limit(0)).count() == 0


def test_no_table_is_gathered_on_the_driver(spark, small, capfd):
    found = jobs.nearest_competitors(spark, small)
    found.collect()
    capfd.readouterr()
    found.explain()
    plan = capfd.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
