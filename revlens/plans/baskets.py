"""Categories that businesses combine."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.plans.analytics import business_categories
from revlens.tables import stored


def category_combinations(business: DataFrame, least_share: float = 0.001) -> DataFrame:
    """categories, size, businesses, share and lift of every set of two or more
    categories that at least ``least_share`` of the businesses have.

    Lift compares the share with what chance would give if categories were
    independent: 1 is chance, more means that businesses tend to combine them.
    """
    baskets = stored(business_categories(business).groupBy("business_id").agg(F.collect_set("category").alias("items")), "baskets")
    n = baskets.count()
    if not n:
        return business.sparkSession.createDataFrame([], "categories string, size int, businesses long, share double, lift double")
    # A little less than asked, as the limit is rounded; the exact test follows.
    sets = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = stored(sets.where(F.col("freq") / n >= least_share).select(F.sort_array("items").alias("items"), "freq"), "category-sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.ln(F.col("freq") / n).alias("chance"))
    several = sets.where(F.size("items") > 1)
    by_chance = several.select("items", "freq", F.explode("items").alias("item")).join(single, "item").groupBy("items", "freq").agg(
        F.sum("chance").alias("chance"))
    share = F.col("freq") / n
    return by_chance.select(F.array_join("items", ", ").alias("categories"), F.size("items").alias("size"), F.col("freq").alias("businesses"),
                            share.alias("share"), F.exp(F.ln(share) - F.col("chance")).alias("lift"))
