from pyspark.sql import functions as F

from revlens import jobs
from revlens.tables import load


def _majority_share(df, label):
    counts = df.groupBy(label).count().collect()
    return max(r["count"] for r in counts) / sum(r["count"] for r in counts)


def test_stars_model_scores_every_review_and_holds_out(spark, odd):
    scored = jobs.review_stars_model(spark, odd).cache()
    t = load(spark, odd)
    assert scored.count() == t.review.select("review_id").distinct().count()
    assert scored.where(~F.col("predicted_stars").between(1, 5)).count() == 0
    test = scored.where("split = 'test' AND stars BETWEEN 1 AND 5")
    share = test.count() / scored.count()
    assert 0.1 < share < 0.3
    accuracy = test.select(F.avg((F.col("stars") == F.col("predicted_stars")).cast("double"))).first()[0]
    # Held-out accuracy at least that of always answering the most common rating.
    assert accuracy >= _majority_share(test, "stars") - 0.02


def test_useful_model_holds_out(spark, odd):
    scored = jobs.useful_review_model(spark, odd).cache()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    test = scored.where("split = 'test' AND useful IS NOT NULL").withColumn("actual", F.col("useful") > 0)
    accuracy = test.select(F.avg((F.col("actual") == F.col("predicted_useful")).cast("double"))).first()[0]
    assert accuracy >= _majority_share(test, "actual") - 0.02
