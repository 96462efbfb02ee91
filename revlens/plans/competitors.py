"""The nearest competitors of every business.

Places are points on a unit sphere in a cube of cells, so the 180th meridian
and the poles need no rule of their own. Per category, the smallest cell around
a business that holds enough others bounds how far its nearest competitors can
be; only cells within that distance are searched. Where businesses are few the
cells are large, so there is no greatest distance, and where they are many the
cells are small: each business is compared with a bounded number of others,
whatever the size of the table. All tables in between grow with the businesses,
so they are joined by sorting (``merge``) and none is gathered on the driver.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.dedupe import pick_version
from revlens.plans.analytics import business_categories

EARTH_KM = 6371.0
# Each level halves the cells of the one before twice; the last has cells of some 12 metres.
LEVELS = range(0, 21, 2)
_FINEST = LEVELS[-1]


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    north, east = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.pow(F.sin(north), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east), 2)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_KM)


def on_sphere(places: DataFrame) -> DataFrame:
    """``places`` with x, y, z between 0 and 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": (F.cos(lat) * F.cos(lon) + 1) / 2, "y": (F.cos(lat) * F.sin(lon) + 1) / 2, "z": (F.sin(lat) + 1) / 2})


def _cell(level: Column, axis: str) -> Column:
    finest = F.least(F.floor(F.col(axis) * (1 << _FINEST)), F.lit((1 << _FINEST) - 1)).cast("int")
    return F.floor(finest / F.pow(F.lit(2.0), _FINEST - level)).cast("int")


def _cells(places: DataFrame) -> DataFrame:
    """``places`` once for every level, with the cell (cx, cy, cz) there."""
    level = F.explode(F.array(*map(F.lit, LEVELS))).alias("level")
    return places.select("*", level).withColumns({f"c{a}": _cell(F.col("level"), a) for a in "xyz"})


def open_businesses(business: DataFrame) -> DataFrame:
    """business_id, latitude, longitude, category: open businesses with a
    possible place, once per category."""
    place = business.select("business_id", "is_open", *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("latitude", "longitude")), "categories")
    one = pick_version(place, "business_id", ["is_open", "latitude", "longitude", "categories"]).where(
        "is_open = 1 and latitude between -90 and 90 and longitude between -180 and 180")
    return one.select("business_id", "latitude", "longitude").join(business_categories(one).hint("merge"), "business_id")


def nearest_competitors(business: DataFrame, k: int = 5) -> DataFrame:
    """business_id, rank, competitor_id, distance_km: each open business's
    ``k`` nearest open businesses that share a category, ties by id."""
    listed = open_businesses(business).checkpoint()
    at = ["category", "latitude", "longitude"]
    # Of many businesses at one place only the first few can be anyone's nearest.
    first = F.row_number().over(Window.partitionBy(*at).orderBy("business_id"))
    known = listed.withColumn("nth", first).where(F.col("nth") <= k + 1).drop("nth")
    known = _cells(on_sphere(known))
    cell = ["category", "level", "cx", "cy", "cz"]

    # The smallest cell around a place with k businesses besides its own.
    crowded = known.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > k) | (F.col("level") == 0))
    own = known.select(*at, "x", "y", "z", *cell[1:]).distinct().join(crowded.hint("merge"), cell).groupBy(*at, "x", "y", "z").agg(F.max("level").alias("level"))
    own = own.withColumns({f"c{a}": _cell(F.col("level"), a) for a in "xyz"})
    # The others in that cell tell how far the nearest can be at most: within the
    # cell's diagonal, so no more than two cells away.
    there = known.select(*cell, *(F.col(a).alias(f"to_{a}") for a in "xyz"))
    apart = sum(((F.col(a) - F.col(f"to_{a}")) ** 2 for a in "xyz"), F.lit(0.0))
    by_distance = Window.partitionBy(*at).orderBy("apart")
    reach = own.join(there.hint("merge"), cell).select(*at, apart.alias("apart")).withColumn("nth", F.row_number().over(by_distance)).where(
        F.col("nth") <= k + 1).groupBy(*at).agg(F.when(F.count(F.lit(1)) > k, F.max("apart")).otherwise(F.lit(9.0)).alias("reach"))
    steps = F.array(*(F.struct(*(F.lit(v).alias(f"d{a}") for a, v in zip("xyz", d, strict=True))) for d in product(range(-2, 3), repeat=3)))
    side = F.pow(F.lit(2.0), -F.col("level"))
    around = own.join(reach.hint("merge"), at).select("*", F.explode(steps).alias("step")).select(
        *at, "x", "y", "z", "level", "reach", *((F.col(f"c{a}") + F.col(f"step.d{a}")).alias(f"c{a}") for a in "xyz"))

    def gap(a: str) -> Column:
        low = F.col(f"c{a}") * side
        return F.greatest(low - F.col(a), F.col(a) - low - side, F.lit(0.0))

    inside = F.lit(True)
    for a in "xyz":
        inside = inside & F.col(f"c{a}").between(0, F.pow(F.lit(2.0), F.col("level")) - 1)
    near = F.pow(gap("x"), 2) + F.pow(gap("y"), 2) + F.pow(gap("z"), 2) <= F.col("reach") * 1.0001 + 1e-18
    asked = around.where(inside & near).select(*cell, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))

    candidates = asked.join(known.select(*cell, "business_id", "latitude", "longitude").hint("merge"), cell).select(
        "category", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.col("business_id").alias("competitor_id"),
        distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")).alias("distance_km"))
    closest = Window.partitionBy(*at).orderBy("distance_km", "competitor_id")
    best = candidates.withColumn("nth", F.row_number().over(closest)).where(F.col("nth") <= k + 1).drop("nth")

    # A competitor in several categories counts once.
    pairs = listed.join(best.hint("merge"), at).where("business_id != competitor_id").groupBy("business_id", "competitor_id").agg(
        F.min("distance_km").alias("distance_km"))
    order = Window.partitionBy("business_id").orderBy("distance_km", "competitor_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "business_id", F.col("rank").cast("int").alias("rank"), "competitor_id", "distance_km")


# ------------------------------------------------------- reference SQL
# The same result by comparing all pairs, for small tables (DuckDB).
NEAREST_COMPETITORS_SQL = r"""
WITH clean AS (
  SELECT business_id, is_open, CASE WHEN NOT isnan(latitude) THEN latitude END AS lat,
         CASE WHEN NOT isnan(longitude) THEN longitude END AS lon, categories FROM business
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY is_open DESC NULLS LAST, lat DESC NULLS LAST,
                        lon DESC NULLS LAST, categories DESC NULLS LAST) AS _rn FROM clean)
  WHERE _rn = 1 AND is_open = 1 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), cats AS (
  SELECT DISTINCT business_id, lat, lon, regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g') AS category FROM one
), pairs AS (
  SELECT DISTINCT a.business_id, b.business_id AS competitor_id,
    2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ^ 2
      + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_km
  FROM cats a JOIN cats b ON a.category = b.category AND a.category <> '' AND a.business_id <> b.business_id
), ranked AS (
  SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS INT) AS rank,
         competitor_id, distance_km FROM pairs
)
SELECT * FROM ranked WHERE rank <= 5
"""
