import datetime as dt
import random
import re
from itertools import combinations

import pytest
from oracle import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators.sequence import with_last
from revlens.plans import baskets, bursts, changes, trends

SQL = {
    "reviews_with_business_then": changes.REVIEWS_WITH_BUSINESS_THEN_SQL,
    "review_bursts": bursts.REVIEW_BURSTS_SQL,
    "review_totals_by_level": trends.REVIEW_TOTALS_BY_LEVEL_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, SQL[name])


def test_last_value_crosses_partitions(spark):
    # One key holds most rows and so spans many partitions, some without any value.
    rows = spark.range(6000).select(
        F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("key"), F.xxhash64("id").alias("at"),
        F.when(F.xxhash64("id", F.lit(1)) % 400 == 0, F.col("id")).alias("value"))
    found = with_last(rows, "key", ["at"], "value", "last", partitions=29)
    plain = rows.withColumn("last", F.last("value", True).over(Window.partitionBy("key").orderBy("at")))
    assert found.exceptAll(plain).isEmpty() and found.count() == 6000
    assert found.where("last is null").count() == plain.where("last is null").count()


def test_bursts_end_after_a_day_of_silence(spark):
    day = 86400
    times = {"busy": [0, day - 1, 2 * day - 2, 3 * day - 2, 3 * day, 3 * day + 5], "calm": [0, day, 2 * day], "few": [0, 1]}
    start = dt.datetime(2021, 1, 1)
    rows = [(f"{b}{i}", b, 1 + i % 5, 0, "x", (start + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S"), start)
            for b, ts in times.items() for i, t in enumerate(ts)]
    review = spark.createDataFrame(rows, "review_id string, business_id string, stars long, useful long, text string, date string, ingested_at timestamp")
    found = [(r["business_id"], r["reviews"], r["avg_stars"], r["other_avg_stars"]) for r in bursts.review_bursts(review).orderBy("started_at").collect()]
    # Stars 1, 2, 3 and then, exactly a day later, 4, 5, 1.
    assert found == [("busy", 3, 2.0, 10 / 3), ("busy", 3, 10 / 3, 2.0)]


def test_category_sets_match_counting(spark):
    rng = random.Random(8)
    names = ["Bars", "Cafés", "Food", "Thai", "Spas"]
    listed = {f"b{i}": rng.sample(names, rng.randrange(0, 5)) for i in range(60)}
    rows = [(b, " , ".join(c)) for b, c in listed.items()] + [("b1", "Food,Food"), ("x", None)]
    listed["b1"] = list({*listed["b1"], "Food"})
    having = [set(c) for c in listed.values() if c]
    found = {r["categories"]: r for r in baskets.category_combinations(spark.createDataFrame(rows, "business_id string, categories string"), 0.1).collect()}
    expected = {}
    for size in range(2, 6):
        for items in combinations(sorted(names), size):
            n = sum(set(items) <= c for c in having)
            if n / len(having) >= 0.1:
                chance = 1.0
                for item in items:
                    chance *= sum(item in c for c in having) / len(having)
                expected[", ".join(items)] = (size, n, n / len(having), n / len(having) / chance)
    assert {k: (r["size"], r["businesses"]) for k, r in found.items()} == {k: v[:2] for k, v in expected.items()}
    for k, (_, _, share, lift) in expected.items():
        assert found[k]["share"] == share and found[k]["lift"] == pytest.approx(lift)


def test_level_totals_use_more_tasks_for_more_reviews(spark, monkeypatch):
    monkeypatch.setattr(trends, "ROWS_A_TASK", 100)
    start = dt.datetime(2021, 1, 1)
    business = spark.createDataFrame([("b", "B", "Town", "TS", 4.0, 1, 1, "Food, Bars")], (
        "business_id string, name string, city string, state string, stars double, review_count long, is_open long, categories string"))
    for n in (150, 950):
        review = spark.createDataFrame([(f"r{i}", f"u{i}", "b", 4, 0, "x", "2021-01-01 00:00:00", start) for i in range(n)], (
            "review_id string, user_id string, business_id string, stars long, useful long, text string, date string, ingested_at timestamp"))
        found = trends.review_totals_by_level(business, review)
        plan = found._jdf.queryExecution().executedPlan().toString()
        # Each review counts in two categories.
        tasks = {int(k) for k in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)}
        assert tasks == {n // 100 + 1, 2 * n // 100 + 1}
        assert {(r["reviews"], r["reviewers"]) for r in found.collect()} == {(n, n)}


def test_level_totals_count_members_without_gathering_groups(spark):
    # Invented rows: members of several cities and years, one without an id, one who
    # writes much, a business without a city or categories, and a review without stars.
    start = dt.datetime(2021, 1, 1)
    places = {"b0": ("Town", "TS", "Food, Bars"), "b1": ("Town", "TS", "Food"), "b2": ("Ville", "TS", "Bars"), "b3": (None, None, None), "b4": ("Town", "US", "Food")}
    business = spark.createDataFrame([(b, b, city, state, 4.0, 1, 1, c) for b, (city, state, c) in places.items()], (
        "business_id string, name string, city string, state string, stars double, review_count long, is_open long, categories string"))
    wrote = [(i, "much" if i % 3 else (None, "a", "b")[i // 3 % 3], f"b{i % 5}", 2019 + i % 4) for i in range(120)]
    review = spark.createDataFrame([(f"r{i}", u, b, None if i == 7 else i % 5, 0, "x", f"{y}-01-01 00:00:00", start) for i, u, b, y in wrote], (
        "review_id string, user_id string, business_id string, stars long, useful long, text string, date string, ingested_at timestamp"))
    expected = {}
    for i, user, b, year in wrote:
        city, state, categories = places[b]
        for category in [(), *((c,) for c in (categories.split(", ") if categories else [None]))]:
            for place in ((), (state,), (state, city and city.lower())):
                for at in ((), (year,)):
                    names = [*("state", "city_key")[:len(place)], *("category",) * len(category), *("year",) * len(at)]
                    key = ("+".join(names) or "total", *(*place, None, None)[:2], *(category or (None,)), *(at or (None,)))
                    expected.setdefault(key, []).append((user, None if i == 7 else i % 5))
    found = trends.review_totals_by_level(business, review)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "distinct" not in plan
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()}
    assert rows.keys() == expected.keys() and found.count() == len(rows)
    for key, all_of in expected.items():
        stars = [s for _, s in all_of if s is not None]
        assert rows[key] == (len(all_of), len({u for u, _ in all_of} - {None}), pytest.approx(sum(stars) / len(stars)))
    assert trends.review_totals_by_level(business, review.limit(0)).count() == 0
