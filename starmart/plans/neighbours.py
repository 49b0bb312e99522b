"""What lies close together: businesses on the map, and products in the baskets of buyers."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

EARTH_KM = 6371.0
LEVELS = 18


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere of radius 6,371 km; equal coordinates give 0."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(level: Column, move: dict[str, Column] | None = None) -> Column:
    """The number of the cube of side 4 / 2 ** `level` that holds a point of the unit sphere, or the point `move` away from it."""
    x, y, z = [F.floor((F.col(c) + (F.lit(0.0) if move is None else move[c]) + 1) * F.pow(F.lit(2.0), level) / 4) + 1 for c in "xyz"]
    return F.shiftleft(F.shiftleft(F.shiftleft(level.cast("long"), LEVELS) + x, LEVELS) + y, LEVELS) + z


def nearest_competitors(businesses: DataFrame, k: int = 5) -> DataFrame:
    """For each business its `k` nearest others that share a category with it.

    `businesses` has one row per gmap_id; those without category or with
    coordinates off the map take no part.  Equal distances rank by id.

    Points are laid on the unit sphere and sorted into cubes of halving size, so
    neither the date line nor the poles are special.  A business is first
    measured against the smallest cube around it that holds k others of a
    category.  The k-th distance found there is one that its k nearest can't
    exceed, so only others within it are listed, from the few cubes it reaches.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = businesses.where("category IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(
        "gmap_id", "latitude", "longitude", "avg_rating", F.explode(F.array_distinct(F.split("category", ", "))).alias("category"),
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    shared_dir(businesses.sparkSession)
    points = points.checkpoint(eager=True)
    # Of many businesses at one spot, only those with the smallest ids can be among anybody's k nearest.
    spot = Window.partitionBy("category", "latitude", "longitude").orderBy("gmap_id")
    near_first = points.withColumn("_n", F.row_number().over(spot)).where(F.col("_n") <= k + 1).drop("_n")
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    index = near_first.select("*", levels).withColumn("cell", _cell(F.col("level")))
    full = index.groupBy("category", "cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k).drop("n")
    own = points.select("gmap_id", "category", "x", "y", "z", levels).select("gmap_id", "category", _cell(F.col("level")).alias("cell"))
    # Cubes are numbered level by level, so the smallest one has the largest number.
    smallest = own.join(full, ["category", "cell"]).groupBy("gmap_id", "category").agg(F.max("cell").alias("cell"))
    others = index.select(
        "category", "cell", F.col("gmap_id").alias("competitor_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.col("avg_rating").alias("competitor_rating"),
    )
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    inside = points.join(smallest, ["gmap_id", "category"]).select("gmap_id", "latitude", "longitude", "category", "cell").join(others, ["category", "cell"])
    kth = F.get(F.sort_array(F.collect_list(distance)), k - 1)
    reach = inside.where("gmap_id <> competitor_id").groupBy("gmap_id", "category").agg(kth.alias("reach"))
    # A category with k others or fewer is small enough to be looked through whole.  Rounding must not shorten a reach.
    asking = points.join(reach, ["gmap_id", "category"], "left").withColumn("reach", F.coalesce("reach", F.lit(4 * EARTH_KM)) * (1 + 1e-9) + 1e-6)
    chord = 2 * F.sin(F.least(F.col("reach") / (2 * EARTH_KM), F.lit(math.pi / 2)))
    # A cube twice as wide as the reach leaves at most two of them to look through in each direction.
    asking = asking.withColumn("chord", chord * (1 + 1e-9)).withColumn(
        "level", F.least(F.greatest(F.floor(F.log2(2 / F.col("chord"))), F.lit(0)), F.lit(LEVELS - 1)).cast("int")
    )
    ends = [dict(zip("xyz", [side * F.col("chord") for side in sides], strict=True)) for sides in product((-1, 1), repeat=3)]
    around = F.array_distinct(F.array(*[_cell(F.col("level"), move) for move in ends]))
    asking = asking.select("gmap_id", "latitude", "longitude", "category", "reach", F.explode(around).alias("cell"))
    pairs = asking.join(others, ["category", "cell"]).where((F.col("gmap_id") != F.col("competitor_id")) & (distance <= F.col("reach"))).select(
        "gmap_id", "category", "competitor_id", distance.alias("distance_km"), "competitor_rating"
    )
    ranked = lambda df, *keys: df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("distance_km", "competitor_id"))).where(F.col("rank") <= k)
    near = pairs.drop("category").distinct()
    return ranked(near, "gmap_id").select("gmap_id", "rank", "competitor_id", "distance_km", "competitor_rating")


def frequently_bought_together(orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product the `k` others whose buyers overlap most with its own, as shared buyers over all buyers of both.

    A buyer counts once for a product.  Only products some buyer has in common
    ever meet, and their shared buyers are summed before they are shuffled.  One
    buyer adds at most as many pairs as the catalogue has; adaptive execution
    splits the join for such a buyer.  Equal overlaps rank by product id.
    """
    known = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    bought = orders.where("user_id IS NOT NULL").select("user_id", "product_id").distinct().join(known.select("product_id"), "product_id")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    other = bought.select("user_id", F.col("product_id").alias("other_product_id"))
    shared = bought.join(other, "user_id").where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).alias("shared_buyers")
    )
    both_ways = shared.select("shared_buyers", F.inline(F.array(
        F.struct(F.col("product_id"), F.col("other_product_id")),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")),
    )))
    other_buyers = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    overlap = F.col("shared_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers"))
    order = Window.partitionBy("product_id").orderBy(F.desc("overlap"), "other_product_id")
    best = both_ways.join(buyers, "product_id").join(other_buyers, "other_product_id").withColumn("overlap", overlap)
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = known.select(F.col("product_id").alias("other_product_id"), F.col("product_name").alias("other_product_name"))
    return best.join(names, "other_product_id").select("product_id", "rank", "other_product_id", "other_product_name", "shared_buyers", "overlap")
