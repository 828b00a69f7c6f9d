"""The nearest places of each category for every point, with a grid index and without comparing all pairs.

Positions become points on the unit sphere in a grid of cubes. A place outside
the 27 cubes around a point is at least a cube's edge away, so once the k-th
nearest place found in there is closer than that, the answer is final. Points
that aren't settled go on to larger cubes, up to one that holds the sphere. The
first cubes are small and grow in steps of four, so a point meets about as many
places in a crowded city as in the country. There are no special cases at the
poles or the date line.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import EARTH_RADIUS_KM, haversine_km
from orderlens.session import stored

# Edges of the cubes in earth radii; the first is about 800 m. Two cubes of the last edge hold everything.
EDGES = (0.000125, 0.0005, 0.002, 0.008, 0.032, 0.128, 0.512, 4.0)
AXES = ("x", "y", "z")


def _on_sphere(lat: Column, lng: Column) -> dict[str, Column]:
    lat, lng = F.radians(lat), F.radians(lng)
    return {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}


def _cubes(df: DataFrame, edge: float, around: bool) -> DataFrame:
    """``df`` with the cube of each row, or a row for each of the 27 around it."""
    steps = list(product((-1, 0, 1), repeat=3)) if around else [(0, 0, 0)]
    own = {a: F.floor(c / edge) for a, c in _on_sphere(F.col("lat"), F.col("lng")).items()}
    cubes = [F.struct(*[(own[a] + s).alias(a) for a, s in zip(AXES, step)]) for step in steps]
    return df.withColumn("cube", F.explode(F.array(*cubes)))


def _within_reach(points: DataFrame, sites: DataFrame, edge: float) -> DataFrame:
    """(cube, point, category, distance_km, place): the places near enough to settle a point with cubes of this edge.

    A place outside the cubes around a point lies at least an edge away in a
    straight line, so those in their corners beyond that distance can't settle
    it either. They are left out before anything is sorted.
    """
    # A metre allows for rounding. The cubes of the last edge hold everything.
    safe_km = 2 * EARTH_RADIUS_KM * math.asin(edge / 2) - 0.001 if edge < EDGES[-1] else math.inf
    distance = F.round(haversine_km("p.lat", "p.lng", "s.lat", "s.lng"), 3)
    # Few stored rows become many here; a merge join spreads them over tasks first.
    return (_cubes(points, edge, around=False).alias("p").join(_cubes(sites, edge, around=True).hint("merge").alias("s"), ["category", "cube"])
            .where(distance < safe_km)
            .select("cube", "point", "category", distance.alias("distance_km"), F.explode("places").alias("place")))


def nearest_places(points: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """(point, category, rank, place, distance_km): the ``k`` nearest places of each category.

    ``points`` has point, lat, lng; ``places`` has category, place, lat, lng, and
    no NULL among them. Distances are rounded to metres before they are compared,
    and equal ones rank by place. Fewer than ``k`` only if a category has fewer.
    """
    order = Window.partitionBy("category", "lat", "lng").orderBy("place")
    # Of places at one position no more than k can matter, so crowded ones don't count for more.
    sites = stored(places.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)
                   .groupBy("category", "lat", "lng").agg(F.array_sort(F.collect_list("place")).alias("places")), "nearest_sites")
    categories = places.select("category").distinct()
    open_pairs = stored(points.distinct().withColumn("categories", F.lit([r.category for r in categories.collect()]).cast("array<string>"))
                        .select("point", "lat", "lng", F.explode("categories").alias("category")), "nearest_points")
    found = []
    for edge in EDGES:
        near = _within_reach(open_pairs, sites, edge)
        # A point has one cube, in which the join has gathered its places: they need no other shuffle.
        by_distance = Window.partitionBy("category", "cube", "point").orderBy("distance_km", "place")
        ranked = stored(near.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k).drop("cube"), "nearest_ranked")
        if edge == EDGES[-1]:
            found.append(ranked)
            break
        final = ranked.where(F.col("rank") == k).select("point", "category")
        found.append(ranked.join(final, ["point", "category"], "left_semi"))
        open_pairs = stored(open_pairs.join(final, ["point", "category"], "left_anti"), "nearest_points")
    return reduce(DataFrame.unionByName, found).select("point", "category", "rank", "place", "distance_km")
