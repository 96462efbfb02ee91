import math
import random

from revlens.plans.duplicates import duplicate_businesses

LISTING = "business_id string, name string, latitude double, longitude double"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def metres(a, b):
    p, q = ([math.cos(math.radians(y)) * math.cos(math.radians(x)), math.cos(math.radians(y)) * math.sin(math.radians(x)), math.sin(math.radians(y))]
            for y, x in (a, b))
    return 2 * 6371000 * math.asin(min(1, math.dist(p, q) / 2))


def grouped(df):
    return {r["business_id"]: (r["group_id"], r["size"]) for r in df.collect()}


def test_matches_and_chains(spark):
    rows = [
        ("a", "Joe's  Diner", 10.0, 20.0), ("b", " joe's diner", 10.0, 20.0), ("c", "Joes Dine", 10.0008, 20.0),  # One group through two edits.
        ("d", "Joe's Diner", 10.002, 20.0),  # Too far.
        ("e", "Café", 0.0, 180.0), ("f", "Café", 0.0, -180.0), ("g", "Cafx", 0.0, 180.0),  # Four letters allow no edit.
        ("h", None, 10.0, 20.0), ("i", "  ", 10.0, 20.0), ("j", "  ", 10.0, 20.0),
        ("k", "Pole", 91.0, 0.0), ("l", "Pole", 91.0, 0.0), ("m", "Lost", float("nan"), 0.0), ("n", "Lost", float("nan"), 0.0),
        ("o", "Twice", 5.0, 5.0), ("o", "Twice", 5.0, 5.0),
    ]
    table = spark.createDataFrame(rows, LISTING)
    assert grouped(duplicate_businesses(table)) == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 2), "f": ("e", 2)}
    assert duplicate_businesses(table.limit(0)).count() == 0


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(250):
        name = list(rng.choice(["golden dragon", "pizza palace", "the corner shop", "ünlü döner"]))
        for _ in range(rng.randrange(4)):
            name[rng.randrange(len(name))] = rng.choice("abcx")
        lat, lon = rng.choice([(40.0, -75.0), (-60.0, 179.9999), (89.9995, 0.0)])
        rows.append((f"b{i:03d}", "".join(name), lat + rng.uniform(-4e-4, 4e-4), lon + rng.uniform(-2e-3, 2e-3)))
    group = {r[0]: r[0] for r in rows}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, (a, name, *at) in enumerate(rows):
        for b, other, *there in rows[i + 1:]:
            if metres(at, there) <= 100 and 5 * edit_distance(name, other) <= max(len(name), len(other)):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    tops = [top(r[0]) for r in rows]
    expected = {r[0]: (t, tops.count(t)) for r, t in zip(rows, tops, strict=True) if tops.count(t) > 1}
    assert 10 < len(expected) < 250
    # Beyond the 180th meridian a longitude goes on from the other side.
    table = spark.createDataFrame([(b, n, y, x - 360 if x > 180 else x) for b, n, y, x in rows], LISTING)
    assert grouped(duplicate_businesses(table)) == expected
