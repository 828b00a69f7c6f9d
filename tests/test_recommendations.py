"""Offers are new to each buyer, complete, and hit as often as plain popularity."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens.functions import parse_ts
from orderlens.plans import recommendations
from orderlens.sources import Tables


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_offers_hit_as_often_as_the_most_bought_products(spark, data_root, data):
    t = Tables(spark, f"{data_root}/{data}")
    rows = (t.lines.join(t.orders, "order_id").join(t.buyers, "customer_id")
            .where("customer_unique_id IS NOT NULL AND product_id IS NOT NULL")
            .select("customer_unique_id", "product_id",
                    (F.to_date(parse_ts("order_purchase_timestamp")) < "2018-05-01").alias("known")).distinct().collect())
    owned, later, buyers = {}, {}, {}
    for person, product, known in rows:
        if known is not None:
            (owned if known else later).setdefault(person, set()).add(product)
        if known:
            buyers[product] = buyers.get(product, 0) + 1
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))

    offers = {}
    for person, rank, product in recommendations.product_recommendations(spark, f"{data_root}/{data}").collect():
        assert offers.setdefault(person, {}).setdefault(rank, product) == product
    assert offers.keys() == owned.keys()
    hits = base = 0
    for person, mine in offers.items():
        assert sorted(mine) == list(range(1, min(5, len(buyers) - len(owned[person])) + 1))
        chosen = set(mine.values())
        assert len(chosen) == len(mine) and chosen <= buyers.keys() and not chosen & owned[person]
        hits += bool(chosen & later.get(person, set()))
        five = [p for p in popular[:5 + len(owned[person])] if p not in owned[person]][:5]
        base += bool(set(five) & later.get(person, set()))
    assert hits >= base - 2 * math.sqrt(base)


def test_people_return_to_a_seller_they_know(spark):
    """Made-up purchases: everyone stays with one seller, so that seller's products come first."""
    known = spark.createDataFrame(
        [(f"{s}{i}", f"{s}-{(i + k) % 8}", s, k) for s in "ab" for i in range(40 if s == "a" else 20) for k in range(2)],
        "person string, product_id string, seller_id string, bought long")
    offers = recommendations.recommend(known).collect()
    assert len(offers) == 60 * 5
    assert all(r.product_id[0] == r.customer_unique_id[0] for r in offers)
