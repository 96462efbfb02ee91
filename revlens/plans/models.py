"""Models over review text, trained and applied with Spark ML.

Both models use the current version of each review, split it into a
training part and a held-out part by a hash of review_id (repeatable, no
sampling state), featurise text with a word tokenizer, hashed term
frequencies and IDF, and fit a logistic regression with Spark's distributed
optimiser. Every review is scored; the held-out part measures quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.dedupe import current_reviews, pick_version

HELD_OUT_PERCENT = 20
TEXT_FEATURES = 1 << 14
REG_GRID = (0.05, 5.0)


def split_of(key: str) -> F.Column:
    """'test' for a stable HELD_OUT_PERCENT of keys, else 'train'."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return F.when(bucket < HELD_OUT_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def _fit(stages, lr: LogisticRegression, train: DataFrame) -> PipelineModel:
    """Fit the feature stages once, then a logistic regression whose strength
    of regularisation is chosen on a validation share of the training rows.
    The featurised training rows are cached for the optimiser's passes."""
    features = Pipeline(stages=stages).fit(train)
    rows = features.transform(train).select(lr.getFeaturesCol(), lr.getLabelCol()).persist()
    try:
        grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build()
        tune = TrainValidationSplit(
            estimator=lr, estimatorParamMaps=grid, trainRatio=0.8, seed=7,
            evaluator=MulticlassClassificationEvaluator(metricName="accuracy", labelCol=lr.getLabelCol()),
        )
        best = tune.fit(rows).bestModel
    finally:
        rows.unpersist()
    return PipelineModel(stages=[*features.stages, best])


def _text_stages(text_features: int, text_col: str = "text"):
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=text_features),
        IDF(inputCol="_tf", outputCol="_text", minDocFreq=2),
    ]


def review_stars_model(review: DataFrame, max_iter: int = 25,
                       text_features: int = TEXT_FEATURES) -> tuple[PipelineModel, DataFrame]:
    """Fit stars (1-5) from text; return the model and every current review
    scored: review_id, split, stars, predicted_stars, confidence."""
    data = current_reviews(review).select(
        "review_id", F.coalesce("text", F.lit("")).alias("text"), "stars", split_of("review_id").alias("split")
    )
    train = data.where((F.col("split") == "train") & F.col("stars").between(1, 5)).withColumn(
        "label", (F.col("stars") - 1).cast("double")
    )
    lr = LogisticRegression(featuresCol="_text", labelCol="label", family="multinomial", maxIter=max_iter)
    model = _fit(_text_stages(text_features), lr, train)
    scored = model.transform(data).select(
        "review_id", "split", "stars",
        (F.col("prediction") + 1).cast("long").alias("predicted_stars"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    return model, scored


def author_activity(users: DataFrame) -> DataFrame:
    """One row per user with numeric activity (the copy with the largest
    review counter)."""
    one = pick_version(users.select("user_id", "review_count", "fans", "useful", "average_stars"),
                       "user_id", ["review_count"])
    return one.select(
        "user_id",
        F.log1p(F.coalesce("review_count", F.lit(0)).cast("double")).alias("author_reviews"),
        F.log1p(F.coalesce("fans", F.lit(0)).cast("double")).alias("author_fans"),
        F.log1p(F.coalesce("useful", F.lit(0)).cast("double")).alias("author_useful"),
        F.coalesce("average_stars", F.lit(0.0)).alias("author_avg_stars"),
    )


def useful_review_model(review: DataFrame, users: DataFrame, max_iter: int = 25,
                        text_features: int = TEXT_FEATURES) -> tuple[PipelineModel, DataFrame]:
    """Fit P(useful > 0) from text, stars and the author's activity; return
    the model and every current review scored: review_id, split, useful,
    predicted_useful, probability."""
    data = (
        current_reviews(review)
        .join(author_activity(users), "user_id", "left")
        .select(
            "review_id", F.coalesce("text", F.lit("")).alias("text"), "useful",
            F.coalesce(F.col("stars").cast("double"), F.lit(0.0)).alias("review_stars"),
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("author_reviews", "author_fans", "author_useful",
                                                           "author_avg_stars")],
            split_of("review_id").alias("split"),
        )
    )
    train = data.where((F.col("split") == "train") & F.col("useful").isNotNull()).withColumn(
        "label", (F.col("useful") > 0).cast("double")
    )
    assemble = VectorAssembler(
        inputCols=["_text", "review_stars", "author_reviews", "author_fans", "author_useful", "author_avg_stars"],
        outputCol="_features",
    )
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=max_iter)
    model = _fit([*_text_stages(text_features), assemble], lr, train)
    scored = model.transform(data).select(
        "review_id", "split", "useful",
        (F.col("prediction") > 0).alias("predicted_useful"),
        vector_to_array("probability")[1].alias("probability"),
    )
    return model, scored
