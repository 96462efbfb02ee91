import pytest
from oracle import assert_same

from revlens import jobs
from revlens.plans import wording


@pytest.mark.parametrize("table", ["small", "odd"])
def test_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same(jobs.praise_and_complaints(spark, folder), folder, wording.PRAISE_AND_COMPLAINTS_SQL)


def test_worked_example(spark):
    # Invented reviews.
    business = spark.createDataFrame([("a", "Food, Bars"), ("a", "Food"), ("b", "Food"), ("c", "Shops")], "business_id string, categories string")
    review = spark.createDataFrame([
        ("a", 5, "Tasty tasty soup"), ("b", 4, "TASTY, quick"), ("b", 1, "Cold soup"), ("a", 3, "cold"), ("c", 5, "nice"), (None, 1, "cold"), ("b", 2, None),
    ], "business_id string, stars long, text string")
    rows = [tuple(r) for r in wording.praise_and_complaints(business, review).orderBy("category", "kind", "rank").collect()]
    assert rows == [("Food", "complaint", 1, "cold", 0.0, 1.0), ("Food", "complaint", 2, "soup", 0.5, 1.0),
                    ("Food", "praise", 1, "tasty", 1.0, 0.0), ("Food", "praise", 2, "quick", 0.5, 0.0)]
    assert wording.praise_and_complaints(business, review.limit(0)).count() == 0
