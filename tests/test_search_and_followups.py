import os

import pyarrow as pa
from oracle import assert_same
from test_streaming import REVIEW_SCHEMA, _review, _rows, _write

from revlens import jobs
from revlens.plans import search
from revlens.streaming import followups
from revlens.streaming import jobs as stream_jobs
from revlens.streaming.common import table_stream

TIP_SCHEMA = pa.schema([("business_id", pa.string()), ("user_id", pa.string()), ("date", pa.string())])


def test_search_matches_sql(spark, odd):
    assert_same(jobs.search_reviews(spark, odd), odd, search.search_reviews_sql(jobs.SEARCHED_PHRASES))


def test_index_answers_further_phrases(spark, scratch):
    texts = {"a": "Crème brûlée, crème!", "b": "CRÈME", "c": "nothing 12 here", "d": "", "e": None, "f": "crème " + "filler " * 50}
    search.build_index(spark.createDataFrame(list(texts.items()), "review_id string, text string"), f"{scratch}/index")
    found = {}
    for r in search.search(spark, f"{scratch}/index", ["brûlée CRÈME", "12", "absent", "?"], k=2).collect():
        found.setdefault(r["phrase"], {})[r["rank"]] = r["review_id"]
    assert found == {"brûlée CRÈME": {1: "a", 2: "b"}, "12": {1: "c"}}
    assert search.search(spark, f"{scratch}/index", ["crème"]).count() == 3


def test_followups_match_sql(spark, odd):
    assert_same(stream_jobs.stream_tip_followups(spark, odd), odd, stream_jobs.STREAM_TIP_FOLLOWUPS_SQL)


def test_followups_resume_and_forget(spark, scratch):
    # Invented rows; tips and reviews come in two deliveries each, the second partly late.
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")

    def tip(day, business="b", user="u"):
        return {"business_id": business, "user_id": user, "date": f"2021-03-{day:02d} 12:00:00"}

    def review(rid, day):
        return _review(rid, "b", 3, 0, "x", f"2021-03-{day:02d} 12:00:00", day)

    _write(src, "tip", 0, [tip(1), tip(1), tip(20)], TIP_SCHEMA)
    _write(src, "review", 0, [review("r1", 8), review("r1", 8), review("r2", 9), review("r3", 20)], REVIEW_SCHEMA)

    def run(name, disorder):
        followups.start(table_stream(spark, src, "tip", 1), table_stream(spark, src, "review", 1), f"{out}/{name}", f"{out}/{name}-state",
                        disorder=disorder).awaitTermination()
        return [(r[2].day, r[3]) for r in _rows(spark.read.parquet(f"{out}/{name}"))]

    for name, disorder in (("all", followups.ANY_DISORDER), ("day", "1 day")):
        assert run(name, disorder) == [(1, "r1"), (20, "r3")]
    _write(src, "tip", 1, [tip(2), tip(1)], TIP_SCHEMA)
    _write(src, "review", 1, [review("r1", 8), review("r4", 21)], REVIEW_SCHEMA)
    # A tip more than a day late is forgotten only where the caller says so.
    assert run("all", followups.ANY_DISORDER) == [(1, "r1"), (2, "r1"), (2, "r2"), (20, "r3"), (20, "r4")]
    assert run("day", "1 day") == [(1, "r1"), (20, "r3"), (20, "r4")]


def test_reviews_wait_once(spark, scratch):
    # Invented rows: one tip and five reviews of its member, and rows without a member or a date.
    src = os.path.join(scratch, "src")
    _write(src, "tip", 0, [{"business_id": "b", "user_id": u, "date": d} for u, d in (("u", "2021-03-06 12:00:00"), (None, "2021-03-06 12:00:00"), ("u", None))],
           TIP_SCHEMA)
    reviews = [_review(f"r{day:02d}", "b", 3, 0, "x", f"2021-03-{day:02d} 12:00:00", day) for day in (5, 6, 10, 13, 14)]
    _write(src, "review", 0, [*reviews, reviews[0] | {"user_id": None}, reviews[0] | {"date": None}], REVIEW_SCHEMA)
    query = followups.start(table_stream(spark, src, "tip"), table_stream(spark, src, "review"), f"{scratch}/out", f"{scratch}/state")
    query.awaitTermination()
    assert [r[3] for r in _rows(spark.read.parquet(f"{scratch}/out"))] == ["r06", "r10", "r13"]
    waiting = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "symmetricHashJoin"]
    assert max(waiting) == 2 + len(reviews)


def test_index_names_each_text_once(spark, scratch):
    texts = spark.createDataFrame([(f"r{i:02d}", "same words here") for i in range(30, 0, -1)], "review_id string, text string")
    search.build_index(texts, f"{scratch}/index")
    assert "review_id" not in spark.read.parquet(f"{scratch}/index/postings").columns
    # Equal scores are ranked by review_id, beyond the last place too.
    found = search.search(spark, f"{scratch}/index", ["words"], 5).orderBy("rank").collect()
    assert [r["review_id"] for r in found] == [f"r{i:02d}" for i in range(1, 6)]
