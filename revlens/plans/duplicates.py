"""Businesses that are listed several times under similar names at one place.

Equal names at equal places are one spot before anything is compared, so a
listing that was imported thousands of times costs one comparison. Spots meet
only others in the same small cell of a grid around the globe. Names there are
compared pair by pair, so the work grows with the square of the different names
within some hundred metres, not with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import city_key
from revlens.operators.dedupe import pick_version
from revlens.operators.graph import connected_components
from revlens.plans.competitors import EARTH_KM, distance_km, on_sphere


def duplicate_businesses(business: DataFrame, metres: float = 100.0, edits: float = 0.2) -> DataFrame:
    """business_id, group_id, size: listings that match another one, directly or
    through others, with the least business_id and the number of listings of
    their group.

    Two listings match when they lie at most ``metres`` apart and their names,
    letter case and spacing aside, differ in at most ``edits`` times as many
    code points as the longer name has. Listings without a name or a possible
    place match nothing. Of rows with one business_id the greatest counts.
    """
    place = business.select("business_id", "name", *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("latitude", "longitude")))
    listed = pick_version(place, "business_id", ["name", "latitude", "longitude"]).withColumn("name", city_key("name")).where(
        "business_id is not null and name <> '' and latitude between -90 and 90 and longitude between -180 and 180").checkpoint()
    spot = ["name", "latitude", "longitude"]
    spots = listed.groupBy(*spot).agg(F.min("business_id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()

    # One side of a pair lies in its own cell, the other in all cells within reach.
    reach = metres / (2000 * EARTH_KM) * 1.001 + 1e-12
    placed = on_sphere(spots)
    own = placed.select("id", *spot, *(F.floor(F.col(a) / (4 * reach)).alias(f"c{a}") for a in "xyz"))
    other = placed.select(F.col("id").alias("other"), *(F.col(c).alias(f"other_{c}") for c in spot), "x", "y", "z")
    for a in "xyz":
        cells = F.sequence(F.floor((F.col(a) - reach) / (4 * reach)), F.floor((F.col(a) + reach) / (4 * reach)))
        other = other.withColumn(f"c{a}", F.explode(cells))
    longer = F.greatest(F.char_length("name"), F.char_length("other_name"))
    shorter = F.least(F.char_length("name"), F.char_length("other_name"))
    near = own.join(other.drop("x", "y", "z"), ["cx", "cy", "cz"]).where(F.col("id") < F.col("other")).where(longer - shorter <= longer * edits).where(
        distance_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude")) * 1000 <= metres)
    pairs = near.where(F.levenshtein("name", "other_name") <= longer * edits).select(
        F.col("id").alias("src"), F.col("other").alias("dst")).checkpoint()

    linked = pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct()
    groups = connected_components(linked, pairs).select("id", "component")
    grouped = spots.join(groups, "id", "left").select(*spot, "n", F.coalesce("component", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.sum("n").alias("size")).where("size > 1")
    return listed.join(grouped.join(sizes, "group_id"), spot).select("business_id", "group_id", "size")
