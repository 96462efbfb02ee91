import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from revlens.operators.dedupe import current_reviews, first_arrivals
from revlens.sources import ingest as batch_ingest
from revlens.streaming import daily, dedupe, landing, totals
from revlens.streaming.common import table_stream

REVIEW_SCHEMA = pa.schema([
    ("review_id", pa.string()), ("user_id", pa.string()), ("business_id", pa.string()), ("stars", pa.int64()),
    ("useful", pa.int64()), ("funny", pa.int64()), ("cool", pa.int64()), ("text", pa.string()),
    ("date", pa.string()), ("ingested_at", pa.timestamp("us", tz="UTC")),
])

T0 = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def _review(rid, biz, stars, useful, text, date, hours):
    return dict(review_id=rid, user_id="u", business_id=biz, stars=stars, useful=useful, funny=0, cool=0,
                text=text, date=date, ingested_at=_at(hours))


# Three deliveries of an invented review feed, in arrival order: repeats,
# an edit, a review that is too late to count, an unreadable date.
FILES = [
    [_review("r1", "b1", 4, 1, "good", "2021-03-01 08:00:00", 1),
     _review("r1", "b1", 4, 1, "good", "2021-03-01 08:00:00", 1),
     _review("r2", "b1", 2, None, "meh", "2021-03-01 09:00:00", 2),
     _review("r3", "b2", None, 0, "x", "n/a", 2)],
    [_review("r1", "b1", 5, 3, "great (edited)", "2021-03-01 08:00:00", 30),
     _review("r4", "b2", 3, 2, "ok", "2021-02-20 10:00:00", 31),
     _review("r5", None, 1, 0, "orphan", "2021-03-02 10:00:00", 32)],
    [_review("r6", "b1", 5, 0, "late", "2021-03-01 10:00:00", 100),
     _review("r2", "b2", 3, 9, "moved", "2021-03-01 09:00:00", 101),
     _review("r7", "b1", 1, 1, "new", "2021-03-05 10:00:00", 102)],
]


def _write(folder, name, idx, rows, schema):
    table = pa.Table.from_pylist(rows, schema=schema)
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet", f"part-{idx}.parquet"))


def _run(start_fn, stream, *args):
    q = start_fn(stream, *args)
    q.awaitTermination()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_review_streams_survive_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out = os.path.join(scratch, "out")
    for i in range(2):
        _write(src, "review", i, FILES[i], REVIEW_SCHEMA)

    def s():
        return table_stream(spark, src, "review", max_files_per_trigger=1)

    def run_all():
        _run(dedupe.start, s(), f"{out}/dedupe", f"{out}/ck-dedupe")
        q = totals.start(s(), f"{out}/totals", f"{out}/ck-totals", snapshot_every=2)
        q.awaitTermination()
        # These files come in the order of their arrival times.
        daily.start(s(), f"{out}/daily", f"{out}/ck-daily", disorder="0 seconds").awaitTermination()

    run_all()
    _write(src, "review", 2, FILES[2], REVIEW_SCHEMA)
    run_all()  # restart from the checkpoints with one more file
    run_all()  # nothing new: no change

    everything = spark.read.parquet(f"{src}/review.parquet")
    firsts = spark.read.parquet(f"{out}/dedupe")
    assert firsts.count() == 7
    assert _rows(firsts.select("review_id", "text")) == _rows(first_arrivals(everything).select("review_id", "text"))

    want = current_reviews(everything).where("business_id IS NOT NULL").groupBy("business_id").agg(
        {"review_id": "count", "stars": "sum", "useful": "sum"})
    got = totals.totals_table(spark, f"{out}/totals")
    assert _rows(got) == _rows(want.select("business_id", "count(review_id)", "sum(stars)", "sum(useful)"))
    assert {r.business_id: r.reviews for r in got.collect()} == {"b1": 3, "b2": 3}

    final = daily.final_counts(spark, f"{out}/daily", f"{out}/ck-daily")
    assert _rows(final) == _rows(daily.daily_counts(everything))
    got_daily = {(r.business_id, r.day): (r.reviews, r.stars_sum) for r in final.collect()}
    # r6 came 90 hours after it was written, and r2's move to b2 came 92 hours
    # after; neither counts.
    assert got_daily[("b1", "2021-03-01")] == (2, 6)
    emitted = {(r.business_id, r.day) for r in spark.read.parquet(f"{out}/daily").collect()}
    assert ("b1", "2021-03-01") in emitted


LINE_SCHEMA = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()),
                         ("line", pa.string())])


def test_landing_stream_applies_each_line_once(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    parts = [
        [("a.tar", "business.json", 1, '{"business_id":"b1"}'), ("a.tar", "business.json", 2, ""),
         ("a.tar", "user.json", 1, '{"user_id":"u1","review_count":"x"}')],
        [("a.tar", "business.json", 1, '{"business_id":"b1"}'),          # a copy of a line already seen
         ("a.tar", "review.json", 1, '{"review_id":"r1"'), ("a.tar", "notes.txt", 1, "hello")],
        [("b.tar", "tip.json", 1, '{"business_id":"b1","user_id":"u1"}')],
    ]
    for i, rows in enumerate(parts):
        _write(src, "raw_lines", i, [dict(zip(LINE_SCHEMA.names, r)) for r in rows], LINE_SCHEMA)
    base = os.path.join(scratch, "tables")
    ck = os.path.join(scratch, "ck")
    for _ in range(2):
        _run(landing.start, table_stream(spark, src, "raw_lines", max_files_per_trigger=1), base, ck)
    got = {r.dataset: (r.loaded, r.quarantined, r.blank) for r in landing.counts(spark, base).collect()}
    lines = spark.read.parquet(f"{src}/raw_lines.parquet").dropDuplicates(["archive", "member", "line_no"])
    _, want_df = batch_ingest.ingest_typed_tables(lines, os.path.join(scratch, "batch"))
    want = {r.dataset: (r.loaded, r.quarantined, r.blank) for r in want_df.collect()}
    assert got == want
    assert got["business"] == (1, 0, 1) and got["user"] == (0, 1, 0)
    assert landing.table(spark, base, "business").count() == 1


def test_daily_counts_read_dates_as_utc(spark):
    from pyspark.sql import Row
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [Row(review_id="a", business_id="b", stars=4, ingested_at=_at(0), date="2021-03-01 00:30:00"),
                Row(review_id="c", business_id="b", stars=2, ingested_at=_at(0), date="2021-02-26 23:30:00")]
        df = spark.createDataFrame(rows, "review_id string, business_id string, stars bigint, "
                                         "ingested_at timestamp, date string")
        got = {(r.day, r.reviews) for r in daily.daily_counts(df).collect()}
        # Both arrive at 2021-03-01 00:00 UTC. Read as UTC, the second was
        # written 48.5 hours earlier and is too late; read as New York time it
        # would be 43.5 hours and count.
        assert got == {("2021-03-01", 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_half_written_batch_is_ignored(spark, scratch):
    from revlens.streaming.common import new_attempt
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = [("a.tar", "business.json", 1, '{"business_id":"b1"}'), ("a.tar", "business.json", 2, '{"business_id":"b2"}')]
    _write(src, "raw_lines", 0, [dict(zip(LINE_SCHEMA.names, r)) for r in rows], LINE_SCHEMA)
    base = os.path.join(scratch, "tables")
    # A crashed run left batch 0 half written: data files but no marker.
    crashed = new_attempt(base, 0)
    spark.createDataFrame([("ghost", None, None, None, None, None)],
                          "business_id string, name string, city string, state string, stars double, "
                          "review_count bigint").write.parquet(f"{crashed}/tables/business")
    spark.createDataFrame([("business", 99, 0, 0)], "dataset string, loaded bigint, quarantined bigint, "
                                                     "blank bigint").write.parquet(f"{crashed}/counts")
    q = landing.start(table_stream(spark, src, "raw_lines"), base, os.path.join(scratch, "ck"))
    q.awaitTermination()
    got = {r.dataset: r.loaded for r in landing.counts(spark, base).collect()}
    assert got["business"] == 2
    assert sorted(r.business_id for r in landing.table(spark, base, "business").collect()) == ["b1", "b2"]


def test_daily_counts_take_files_in_any_order(spark, scratch):
    for at, i in enumerate(reversed(range(3))):
        _write(f"{scratch}/src", "review", at, FILES[i], REVIEW_SCHEMA)
    _run(daily.start, table_stream(spark, f"{scratch}/src", "review", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck")
    want = daily.daily_counts(spark.read.parquet(f"{scratch}/src/review.parquet"))
    assert _rows(daily.final_counts(spark, f"{scratch}/out", f"{scratch}/ck")) == _rows(want)


@pytest.mark.parametrize("job", [daily, dedupe, totals])
def test_no_call_for_each_key(spark, scratch, capfd, job):
    # A Python call for every review or window takes hours on a large feed.
    _write(f"{scratch}/src", "review", 0, FILES[0], REVIEW_SCHEMA)
    q = job.start(table_stream(spark, f"{scratch}/src", "review"), f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    capfd.readouterr()
    q.explain()
    plan = capfd.readouterr().out
    assert "Physical Plan" in plan and "FlatMapGroups" not in plan
