import pytest

from revlens import jobs
from revlens.plans import basics, reports

from oracle import assert_same

REPORT_SQL = {
    "most_useful_reviews": reports.MOST_USEFUL_REVIEWS_SQL,
    "most_useful_reviews_inclusive": reports.MOST_USEFUL_REVIEWS_INCLUSIVE_SQL,
    "top_users_by_city": reports.TOP_USERS_BY_CITY_SQL,
    "top_reviewers_by_city": reports.TOP_REVIEWERS_BY_CITY_SQL,
    "businesses_with_photos": reports.BUSINESSES_WITH_PHOTOS_SQL,
    "businesses_with_photos_once": reports.BUSINESSES_WITH_PHOTOS_ONCE_SQL,
    "top_early_tippers": reports.TOP_EARLY_TIPPERS_SQL,
    "most_reviewed_cities": reports.MOST_REVIEWED_CITIES_SQL,
    "report_suite": reports.REPORT_SUITE_SQL,
    "project_columns": basics.PROJECT_COLUMNS_SQL,
    "filter_stars": basics.FILTER_STARS_SQL,
    "filter_joined_before": basics.FILTER_JOINED_BEFORE_SQL,
    "alias_column": basics.ALIAS_COLUMN_SQL,
    "year_of_date": basics.YEAR_OF_DATE_SQL,
    "drop_join_key": basics.DROP_JOIN_KEY_SQL,
    "join_business_review": basics.JOIN_BUSINESS_REVIEW_SQL,
    "join_business_tip": basics.JOIN_BUSINESS_TIP_SQL,
    "join_business_tip_user": basics.JOIN_BUSINESS_TIP_USER_SQL,
    "join_business_photos": basics.JOIN_BUSINESS_PHOTOS_SQL,
    "join_user_tip": basics.JOIN_USER_TIP_SQL,
    "sum_by_city": basics.SUM_BY_CITY_SQL,
    "sum_by_city_user": basics.SUM_BY_CITY_USER_SQL,
    "count_by_user": basics.COUNT_BY_USER_SQL,
    "sort_desc": basics.SORT_DESC_SQL,
    "sort_asc": basics.SORT_ASC_SQL,
    "top_n": basics.TOP_N_SQL,
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, REPORT_SQL[name])


@pytest.mark.parametrize("name", ["most_useful_reviews", "top_users_by_city", "businesses_with_photos",
                                  "top_early_tippers", "most_reviewed_cities", "report_suite"])
def test_matches_sql_at_small_scale(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), small, REPORT_SQL[name])


# A hand-made export: look-alike and NULL values, orphans, ties, a bad date.
@pytest.fixture(scope="module")
def golden(spark):
    business = spark.createDataFrame(
        [
            ("b1", "Alpha Diner", "Springfield", "IL", 4.5, 10),
            ("b2", "Bravo Bar", "Springfield", "MA", 3.0, 5),
            ("b3", "Café Charlie and Roastery", "Montréal", "QC", 3.5, 20),
            ("b4", "Delta Deli", "montréal", "QC", 5.0, 7),
            ("b5", "Echo Eats", None, "NV", 4.0, 2),
            ("b6", "Foxtrot Foods", "Reno", "NV", None, None),
            ("b7", "Alpha Diner", "Springfield", "IL", 4.5, 1),
        ],
        "business_id string, name string, city string, state string, stars double, review_count bigint",
    )
    review = spark.createDataFrame(
        [("b1", "u1", 9), ("b1", "u1", 9), ("b2", "u2", 50), ("b3", "u2", 12), ("b3", "u3", None),
         ("b5", "u1", 3), ("b6", "u1", 70), ("b9", "u1", 99), (None, "u1", 98)],
        "business_id string, user_id string, useful bigint",
    )
    tip = spark.createDataFrame(
        [("b1", "u1"), ("b1", "u1"), ("b2", "u1"), ("b9", "u1"), ("b3", "u2"), ("b3", "u3"),
         ("b5", "u3"), ("b6", "u5"), ("b1", "u9"), ("b1", None)],
        "business_id string, user_id string",
    )
    users = spark.createDataFrame(
        [("u1", 100, "2016-12-31"), ("u2", 7, "2017-01-01"), ("u3", 40, "2010-06-15 08:30:00"),
         ("u4", 500, "2012-03-01"), ("u5", None, "junk")],
        "user_id string, review_count bigint, member_since string",
    )
    photos = spark.createDataFrame([("b1",), ("b1",), ("b7",), ("b2",), ("b6",), ("b9",)], "business_id string")
    return dict(business=business, review=review, tip=tip, users=users, photos=photos)


def rows(df):
    return [list(r) for r in df.collect()]


def test_golden_most_useful_reviews(golden):
    got = rows(reports.most_useful_reviews(golden["business"], golden["review"]))
    assert got == [["Montréal", "Café Charlie and Roastery", 12], ["Springfield", "Alpha Diner", 9],
                   ["Springfield", "Alpha Diner", 9], [None, "Echo Eats", 3],
                   ["Montréal", "Café Charlie and Roastery", None]]


def test_golden_inclusive_keeps_three_stars(golden):
    got = rows(reports.most_useful_reviews_inclusive(golden["business"], golden["review"]))
    assert got[0] == ["Springfield", "Bravo Bar", 50]
    assert len(got) == 6


def test_golden_top_users_by_city(golden):
    got = rows(reports.top_users_by_city(golden["business"], golden["tip"], golden["users"]))
    assert got == [["Springfield", "u1", 300], ["Montréal", "u3", 40], [None, "u3", 40],
                   ["Montréal", "u2", 7], ["Reno", "u5", None]]


def test_golden_businesses_with_photos(golden):
    got = rows(reports.businesses_with_photos(golden["business"], golden["photos"]))
    assert got == [["Alpha Diner", "Springfield", "IL", 4.5]] * 3 + [
        ["Bravo Bar", "Springfield", "MA", 3.0], ["Foxtrot Foods", "Reno", "NV", None]]
    once = rows(reports.businesses_with_photos_once(golden["business"], golden["photos"]))
    assert once == [["Alpha Diner", "Springfield", "IL", 4.5]] * 2 + [
        ["Bravo Bar", "Springfield", "MA", 3.0], ["Foxtrot Foods", "Reno", "NV", None]]


def test_golden_photo_copies_are_capped_but_exact(golden):
    top2 = rows(reports.businesses_with_photos(golden["business"], golden["photos"], n=2))
    assert top2 == [["Alpha Diner", "Springfield", "IL", 4.5]] * 2


def test_golden_top_early_tippers(golden):
    got = rows(reports.top_early_tippers(golden["users"], golden["tip"]))
    assert got == [["u1", 4], ["u3", 2]]


def test_golden_most_reviewed_cities(golden):
    got = rows(reports.most_reviewed_cities(golden["business"]))
    assert got == [["Montréal", 20], ["Springfield", 16], ["montréal", 7], [None, 2], ["Reno", None]]


def test_golden_top_reviewers_by_city(golden):
    got = rows(reports.top_reviewers_by_city(golden["business"], golden["review"]))
    assert got == [["Springfield", "u1", 2], ["Montréal", "u2", 1], ["Montréal", "u3", 1],
                   ["Reno", "u1", 1], ["Springfield", "u2", 1], [None, "u1", 1]]


def test_row_limits(golden):
    b = golden["business"]
    assert reports.most_reviewed_cities(b, n=0).count() == 0
    assert reports.most_reviewed_cities(b, n=None).count() == 5
    with pytest.raises(ValueError):
        reports.most_reviewed_cities(b, n=-1)


def test_top_n_is_prefix_of_top_n_plus_one(spark, odd):
    from revlens.tables import load
    t = load(spark, odd)
    a = rows(reports.most_useful_reviews(t.business, t.review, n=7))
    b = rows(reports.most_useful_reviews(t.business, t.review, n=8))
    assert a == b[:7]


def test_unlimited_city_sums_total_the_table(spark, odd):
    from pyspark.sql import functions as F
    from revlens.tables import load
    t = load(spark, odd)
    total = t.business.agg(F.sum("review_count")).first()[0]
    assert reports.most_reviewed_cities(t.business, n=None).agg(F.sum("review_count")).first()[0] == total


def test_report_suite(golden):
    out = reports.report_suite(golden)
    got = {(r.report, r.position): r.row_json for r in out.collect()}
    assert got[("most_reviewed_cities", 1)] == '{"city":"Montréal","review_count":20}'
    assert got[("most_reviewed_cities", 5)] == '{"city":"Reno","review_count":null}'
    assert got[("businesses_with_photos", 1)] == '{"name":"Alpha Diner","city":"Springfield","state":"IL","stars":4.5}'
    assert len([k for k in got if k[0] == "top_early_tippers"]) == 2
    assert reports.report_suite(golden, n=0).count() == 0
    with pytest.raises(ValueError):
        reports.report_suite(golden, reports=[])
    with pytest.raises(ValueError):
        reports.report_suite(golden, reports=["nope"])
    with pytest.raises(ValueError, match="photos"):
        reports.report_suite({k: v for k, v in golden.items() if k != "photos"})


def test_report_suite_all_rows_numbered(golden):
    out = reports.report_suite(golden, reports=["most_reviewed_cities"], n=None)
    assert [r.position for r in out.collect()] == [1, 2, 3, 4, 5]


def test_year_of_date_reading(spark):
    from revlens.functions.dates import year_of_date
    texts = ["2016", "2016-5", "2016-05-07", " 2015-02-28T10:00 ", "2016-02-29 x", "2015-02-29",
             "2016-02-30", "0000-00-00", "2016/05/01", "", "junk", "2016-13-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(year_of_date("t")).collect()]
    assert got == [2016, 2016, 2016, 2015, 2016, None, None, None, None, None, None, None, None]


def test_date_layout_checks(spark):
    from revlens.functions.dates import is_date_optional_time_text, is_timestamp_text, timestamp_of_text
    # Invented date texts covering each way a text can miss its layout.
    texts = ["2020-02-29 23:59:59", "2019-02-29 10:00:00", "2020-04-31 00:00:00", "2020-01-01 24:00:00",
             "2020-01-01 10:60:00", "2020-01-01T10:00:00", " 2020-01-01 10:00:00", "2020-01-01", "2020/01/01",
             "2020-1-01 10:00:00", "", None, "2020-12-31 00:00:00 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_timestamp_text("t"), is_date_optional_time_text("t"), timestamp_of_text("t")).collect()
    assert [r[0] for r in rows] == [True] + [False] * 12
    assert [r[1] for r in rows] == [True, False, False, False, False, False, False, True, False, False,
                                    False, False, False]
    assert rows[0][2] is not None and all(r[2] is None for r in rows[1:])


def test_suite_names_every_missing_table(spark, small, scratch):
    import os
    import shutil
    from revlens.tables import MissingTablesError
    for name in ("business", "review"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    with pytest.raises(MissingTablesError, match="photos, tip, users"):
        jobs.report_suite(spark, scratch)
