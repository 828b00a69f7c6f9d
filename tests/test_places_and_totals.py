"""Nearest places and running totals, against comparing everything with everything."""

import math
import random

from orderlens.operators import nearest
from orderlens.operators.nearest import nearest_places
from orderlens.operators.ranking import running_totals


def km(a, b):
    (lat1, lng1), (lat2, lng2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def test_nearest_places_at_poles_date_line_and_in_crowds(spark):
    rng = random.Random(3)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(25)]
    spots += [(89.99, 10.0), (89.99, -170.0), (0.0, 179.999), (0.0, -179.999), (-23.5, -46.6), (-23.501, -46.601)]
    points = [(f"p{i}", *spot) for i, spot in enumerate(spots)]
    places = [(category, f"s{i:03}", *rng.choice(spots)) for i in range(120) for category in ("a", "b")] + [("rare", "s000", 0.0, 0.0)]
    got = nearest_places(spark.createDataFrame(points, "point string, lat double, lng double"),
                         spark.createDataFrame(places + places[:9], "category string, place string, lat double, lng double"), 3)
    want = set()
    for name, *at in points:
        for category in ("a", "b", "rare"):
            near = sorted((km(at, spot), place) for c, place, *spot in places if c == category)[:3]
            want |= {(name, category, rank, place) for rank, (_, place) in enumerate(near, 1)}
    assert {(r.point, r.category, r.rank, r.place) for r in got.collect()} == want


def test_running_totals_see_only_what_came_before(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.randrange(300), rng.choice([1, 5, None])) for _ in range(3000)]
    got = running_totals(spark.createDataFrame(rows, "g string, at int, w int"), ["g"], "at", ["w"], partitions=7).collect()
    assert len(got) == len({(g, at) for g, at, _ in rows})
    assert all(r.before_w == sum(w or 0 for g, at, w in rows if g == r.g and at < r["at"]) for r in got)


def test_points_in_a_crowded_city_meet_only_places_nearby(spark):
    # A made-up city of 400 positions, one kilometre apart.
    city = spark.range(400).selectExpr("id", "(id % 20) * 0.009 AS lat", "(id div 20) * 0.009 AS lng")
    edge = nearest.EDGES[0]
    met = nearest._cubes(city, edge, around=False).join(nearest._cubes(city, edge, around=True), "cube").count()
    assert 400 < met < 400 * 400 / 5


def test_only_places_that_can_settle_a_point_are_ranked(spark):
    # The same made-up city, in which every position is a buyer's and a seller's.
    city = [(f"{i:03}", (i % 20) * 0.009, (i // 20) * 0.009) for i in range(400)]
    points = spark.createDataFrame([(*c, "a") for c in city], "point string, lat double, lng double, category string")
    sites = spark.createDataFrame([("a", [name], *at) for name, *at in city], "category string, places array<string>, lat double, lng double")
    near = nearest._within_reach(points, sites, 0.0005).select("point", "place").collect()
    reach = 0.0005 * 6371 - 0.001
    assert len(near) == sum(km(a, b) < reach for _, *a in city for _, *b in city)
