import datetime as dt

from revlens import jobs
from revlens.plans import changes

from oracle import assert_same


def test_upsert_matches_sql(spark, odd):
    assert_same(jobs.upsert_business_updates(spark, odd), odd, changes.UPSERT_BUSINESS_UPDATES_SQL)


def test_history_matches_sql(spark, odd):
    assert_same(jobs.business_history(spark, odd), odd, changes.BUSINESS_HISTORY_SQL)


SCHEMA = ("change_id bigint, business_id string, op string, changed_at timestamp, name string, city string, "
          "state string, stars double, review_count bigint, is_open bigint")


def _updates(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_is_order_free_and_idempotent(spark, scratch):
    t = [dt.datetime(2020, 1, d) for d in range(1, 6)]
    business = spark.createDataFrame(
        [("b1", "Old", "X", "AA", 3.0, 5, 1), ("b2", "Gone", "Y", "BB", 4.0, 9, 1), ("b3", "Keep", "Z", "CC", None, 1, 0)],
        "business_id string, name string, city string, state string, stars double, review_count bigint, is_open bigint",
    )
    feed = [
        (1, "b1", "upsert", t[1], "New", "X", "AA", 4.5, 6, 1),
        (2, "b2", "delete", t[2], None, None, None, None, None, None),
        (3, "b2", "upsert", t[0], "Late", "Y", "BB", 1.0, 1, 1),   # arrives late: older than the delete
        (4, "b4", "upsert", t[3], "Fresh", None, "DD", None, None, 1),
        (4, "b4", "upsert", t[3], "Fresh", None, "DD", None, None, 1),  # delivered twice
        (5, "b1", "upsert", t[1], "Tie", "X", "AA", 2.0, 7, 1),   # same time as change 1, higher id
    ]
    want = {
        ("b1", "Tie", "X", "AA", 2.0, 7, 1, 5),
        ("b3", "Keep", "Z", "CC", None, 1, 0, None),
        ("b4", "Fresh", None, "DD", None, None, 1, 4),
    }
    got = {tuple(r) for r in changes.upsert_business_updates(business, _updates(spark, feed)).collect()}
    assert got == want
    shuffled = _updates(spark, list(reversed(feed)) + feed)
    assert {tuple(r) for r in changes.upsert_business_updates(business, shuffled).collect()} == want
    # Stored: apply in two runs, the second resuming after the first.
    target = f"{scratch}/stored"
    changes.apply_updates(spark, target, business, _updates(spark, feed[:2]))
    out = changes.apply_updates(spark, target, business, _updates(spark, feed))
    assert {tuple(r) for r in out.collect()} == want
    again = changes.apply_updates(spark, target, business, _updates(spark, feed))
    assert {tuple(r) for r in again.collect()} == want


def test_history_intervals(spark):
    t = [dt.datetime(2020, 1, d) for d in range(1, 6)]
    feed = [
        (1, "b1", "upsert", t[0], "A", "X", "S", 1.0, 1, 1),
        (2, "b1", "upsert", t[1], "B", "X", "S", 1.0, 1, 1),
        (3, "b1", "delete", t[2], None, None, None, None, None, None),
        (4, "b1", "upsert", t[2], "C", "X", "S", 1.0, 1, 1),
        (4, "b1", "upsert", t[2], "C", "X", "S", 1.0, 1, 1),
    ]
    got = sorted((r.change_id, r.valid_from, r.valid_to, r.is_current)
                 for r in changes.business_history(_updates(spark, feed)).collect())
    assert got == [(1, t[0], t[1], False), (2, t[1], t[2], False), (4, t[2], None, True)]


def test_next_row_across_partitions_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from revlens.operators.sequence import with_next

    # One hot key with most rows, so it spans several range partitions.
    rows = [("hot", i, i * 10) for i in range(400)] + [(f"k{j}", i, i) for j in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {(r.k, r.t): r.nv for r in with_next(df, "k", ["t"], "v", "nv", partitions=7).collect()}
    w = Window.partitionBy("k").orderBy("t")
    want = {(r.k, r.t): r.nv for r in df.select("k", "t", F.lead("v").over(w).alias("nv")).collect()}
    assert got == want
