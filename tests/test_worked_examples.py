"""Small cases with results worked out by hand."""

import datetime as dt
import pathlib

from revlens.plans import analytics, reports
from revlens.sources import catalog
from revlens.streaming import daily

REVIEW = "review_id string, user_id string, business_id string, stars long, useful long, text string, date string, ingested_at timestamp"


def at(hour):
    return dt.datetime(2021, 3, 1, hour, tzinfo=dt.timezone.utc)


def test_scorecard_counts_moved_reviews_with_their_current_stars(spark):
    written = "2021-03-01 08:00:00"
    review = spark.createDataFrame([
        ("r1", "u", "b1", 2, 0, "old", written, at(9)),
        ("r1", "u", "b2", 5, 1, "moved to b2", written, at(10)),
        ("r2", "u", "b1", 4, 0, "stays", written, at(9)),
        ("r3", "u", None, 1, 0, "no business", written, at(9)),
    ], REVIEW)
    business = spark.createDataFrame([("b1",), ("b2",), ("b3",)], "business_id string")
    tip = spark.createDataFrame([], "business_id string")
    photos = spark.createDataFrame([], "business_id string, photo_id string")
    rows = {r["business_id"]: (r["reviews"], r["avg_review_stars"]) for r in analytics.business_scorecard(business, review, tip, photos).collect()}
    # b1 has r1, whose current version gives 5 stars, and r2 with 4.
    assert rows == {"b1": (2, 4.5), "b2": (1, 5.0), "b3": (0, None)}


def test_daily_counts_take_the_highest_of_tied_first_arrivals(spark):
    rows = [("r1", "u", "b", s, 0, "x", "2021-03-01 08:00:00", at(h)) for s, h in ((None, 9), (2, 9), (4, 9), (5, 10))]
    table = spark.createDataFrame(rows, REVIEW)
    assert [tuple(r) for r in daily.daily_counts(table).collect()] == [("b", "2021-03-01", 1, 4)]


def test_dataset_files_count_wherever_they_lie_and_are_parsed_once(spark, scratch):
    # Invented records.
    files = {
        "a/business.json": '{"business_id":"b1","city":"Ulm","review_count":3}\n',
        "_b/.c/business.json": '{"business_id":"b2","city":"Ulm","review_count":4}\n',
        "c[1]/business.part.json": '{"business_id":"b3","city":"Bonn","review_count":5}\n',
        "a/business.geojson": '{"business_id":"b4","city":"Ulm","review_count":100}\n',
        "business.json/notes.txt": "no record\n", "a/_business.json": "{}\n",
    }
    for name, text in files.items():
        path = pathlib.Path(scratch, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    for infer in (False, True):
        tables = catalog.load_json_folder(spark, scratch, ["business"], infer=infer)
        assert [tuple(r) for r in reports.most_reviewed_cities(tables["business"]).collect()] == [("Ulm", 7), ("Bonn", 5)]
        plan = tables["business"]._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" not in plan and "parquet" in plan.lower()


def test_folders_are_listed_at_any_depth_and_number(spark, scratch):
    names = {f"many/{i}/deep/er/tip.json" for i in range(70)} | {"one/two/three/four/user.json", "top.json"}
    for name in names:
        path = pathlib.Path(scratch, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("{}\n")
    assert {(r["path"], r["size_bytes"]) for r in catalog.list_files(spark, scratch).collect()} == {(n, 3) for n in names}
