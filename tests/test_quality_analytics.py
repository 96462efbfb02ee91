import datetime as dt

import pytest

from revlens import jobs
from revlens.operators import dedupe
from revlens.plans import analytics, quality, trends
from revlens.tables import load

from oracle import assert_same, normalize

SQL = {
    "dedupe_reviews": quality.DEDUPE_REVIEWS_SQL,
    "referential_integrity": quality.REFERENTIAL_INTEGRITY_SQL,
    "duplicate_keys": quality.DUPLICATE_KEYS_SQL,
    "null_profile": quality.NULL_PROFILE_SQL,
    "invalid_dates": quality.INVALID_DATES_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "stored_vs_actual_review_count": analytics.STORED_VS_ACTUAL_REVIEW_COUNT_SQL,
    "review_counts_by_city": analytics.REVIEW_COUNTS_BY_CITY_SQL,
    "city_normalized_review_totals": analytics.CITY_NORMALIZED_REVIEW_TOTALS_SQL,
    "top_reviewers_per_city": analytics.TOP_REVIEWERS_PER_CITY_SQL,
    "business_scorecard": analytics.BUSINESS_SCORECARD_SQL,
    "user_activity_summary": analytics.USER_ACTIVITY_SUMMARY_SQL,
    "monthly_review_volume": analytics.MONTHLY_REVIEW_VOLUME_SQL,
    "category_rankings": analytics.CATEGORY_RANKINGS_SQL,
    "photo_label_counts": analytics.PHOTO_LABEL_COUNTS_SQL,
    "tips_by_signup_cohort": analytics.TIPS_BY_SIGNUP_COHORT_SQL,
    "top_businesses_by_state": analytics.TOP_BUSINESSES_BY_STATE_SQL,
    "rolling_business_rating": analytics.ROLLING_BUSINESS_RATING_SQL,
    "category_review_totals": analytics.CATEGORY_REVIEW_TOTALS_SQL,
    "city_monthly_trend": trends.CITY_MONTHLY_TREND_SQL,
    "elite_member_activity": trends.ELITE_MEMBER_ACTIVITY_SQL,
    "reviewer_retention": trends.REVIEWER_RETENTION_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, SQL[name])


def test_dedupe_keeps_one_row_per_review(spark, odd):
    from revlens.tables import load
    t = load(spark, odd)
    out = quality.dedupe_reviews(t.review)
    assert out.count() == t.review.select("review_id").distinct().count()


def test_dedupe_tie_rules(spark):
    import datetime as dt
    a = dt.datetime(2020, 1, 1)
    b = dt.datetime(2020, 1, 2)
    rows = [
        ("r1", 1, "old", a), ("r1", 5, "new", b), ("r1", 2, "newer?", b),
        ("r2", None, "x", a), ("r2", 0, None, a), ("r2", 0, "y", a),
        ("r3", 3, "same", a), ("r3", 3, "same", a),
    ]
    df = spark.createDataFrame(rows, "review_id string, useful bigint, text string, ingested_at timestamp")
    got = {r.review_id: (r.useful, r.text) for r in quality.dedupe_reviews(df).collect()}
    assert got == {"r1": (5, "new"), "r2": (0, "y"), "r3": (3, "same")}


def test_city_key_folds_variants(spark):
    from revlens.functions.text import city_key
    import unicodedata
    nfd = unicodedata.normalize("NFD", "Montréal")
    df = spark.createDataFrame([("Montréal",), ("  montréal ",), (nfd,), ("MONTRÉAL\t",), ("",), (None,),
                                ("New   York",)], "c string")
    got = [r[0] for r in df.select(city_key("c")).collect()]
    assert got == ["montréal"] * 4 + [None, None, "new york"]


def test_rolling_window_edges(spark):
    import datetime as dt
    ts = dt.datetime(2020, 1, 1)
    rows = [("a", "b1", 4, "2020-01-01 10:00:00"), ("b", "b1", 2, "2020-03-30 00:00:00"),
            ("c", "b1", 5, "2020-03-31 00:00:00"), ("d", "b1", 1, "2020-02-30 00:00:00")]
    df = spark.createDataFrame([(i, b, s, d, 0, "t", ts) for i, b, s, d in rows],
                               "review_id string, business_id string, stars bigint, date string, "
                               "useful bigint, text string, ingested_at timestamp")
    got = {r.day: (r.reviews_90d, r.avg_stars_90d) for r in analytics.rolling_business_rating(df).collect()}
    # 2020-03-30 is the 90th day counting from 2020-01-01; 2020-03-31 is the 91st.
    assert got == {"2020-01-01": (1, 4.0), "2020-03-30": (2, 3.0), "2020-03-31": (2, 3.5)}


def test_quality_report_writes_quarantine(spark, odd, scratch):
    from revlens.tables import load
    t = load(spark, odd)
    report = {r.rule: r.failing_rows for r in quality.data_quality_report(t, quarantine=f"{scratch}/q").collect()}
    written = spark.read.parquet(f"{scratch}/q/review_date_valid").count()
    assert written == report["review_date_valid"] > 0


@pytest.mark.parametrize("few", [dedupe.FEW_REVIEWS, 0])
def test_values_of_current_versions_need_few_texts(spark, odd, monkeypatch, few):
    monkeypatch.setattr(dedupe, "FEW_REVIEWS", few)
    review = load(spark, odd).review
    columns = ["review_id", "business_id", "stars", "date", "funny"]
    got = dedupe.current_values(review, *columns[1:])
    assert normalize(got.collect()) == normalize(dedupe.current_reviews(review).select(columns).collect())


def test_values_of_current_versions_where_only_texts_decide(spark):
    at = dt.datetime(2020, 1, 1)
    rows = [("r1", 1, "a", None, 5, at), ("r1", 1, "b", 5, None, at),   # told apart by text
            ("r2", 1, "b", 3, 3, at), ("r2", 1, "a", 3, 3, at),         # differ in text alone
            ("r3", 2, "a", 4, 4, at), ("r3", 1, "b", 1, 1, at)]
    review = spark.createDataFrame(rows, "review_id string, useful long, text string, stars long, funny long, ingested_at timestamp")
    assert sorted(map(tuple, dedupe.current_values(review, "stars", "funny").collect())) == [
        ("r1", 5, None), ("r2", 3, 3), ("r3", 4, 4)]
