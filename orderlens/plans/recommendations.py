"""Products to offer each known buyer next.

People mostly buy what is popular. Some also return to a seller they know; how
many more than chance would bring back is learned from past orders, and by that
much a seller's own best products count for its buyers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import parse_ts
from orderlens.session import stored
from orderlens.sources import Tables

OFFERS = 5
KNOWN_UNTIL = dt.date(2018, 5, 1)


def known_purchases(t: Tables, until: dt.date = KNOWN_UNTIL) -> DataFrame:
    """Distinct (person, product_id, seller_id, bought) of orders purchased before ``until``."""
    orders = (t.orders.select("order_id", "customer_id", parse_ts("order_purchase_timestamp").alias("bought"))
              .where(F.to_date("bought") < F.lit(until)))
    people = t.buyers.where("customer_unique_id IS NOT NULL").select("customer_id", F.col("customer_unique_id").alias("person"))
    lines = t.lines.where("product_id IS NOT NULL").select("order_id", "product_id", "seller_id")
    return lines.join(orders.join(people, "customer_id"), "order_id").select("person", "product_id", "seller_id", "bought").distinct()


def seller_loyalty(known: DataFrame) -> DataFrame:
    """One row ``loyalty``: how much oftener than by chance people return to their first seller.

    Two standard errors are taken off, so that noise counts as no loyalty.
    """
    first = known.groupBy("person").agg(F.min(F.struct("bought", "seller_id")).alias("first"))
    sizes = known.groupBy("seller_id").agg(F.count("*").alias("n"))
    share = sizes.join(F.broadcast(sizes.agg(F.sum("n").alias("all"))), F.lit(True)).select(
        F.col("seller_id").alias("known_seller"), (F.col("n") / F.col("all")).alias("share"))
    later = (known.join(first, "person").where(F.col("bought") > F.col("first.bought"))
             .join(share, F.col("first.seller_id") == F.col("known_seller")))
    seen = later.agg(F.avg((F.col("seller_id") == F.col("known_seller")).cast("double")).alias("back"),
                     F.avg("share").alias("chance"), F.count("*").alias("n"))
    error = F.sqrt(F.col("back") * (1 - F.col("back")) / F.col("n"))
    return seen.select(F.coalesce(F.when((F.col("n") > 0) & (F.col("chance") < 1), F.greatest(
        F.lit(0.0), (F.col("back") - 2 * error - F.col("chance")) / (1 - F.col("chance")))), F.lit(0.0)).alias("loyalty"))


def _ranked(known: DataFrame, by: list[str], places: int) -> DataFrame:
    """The first ``places`` products by number of buyers, as (``by``, product_id, place, share).

    The bound on the place lets every task drop the rest before the ranking.
    """
    buyers = known.select(*by, "person", "product_id").distinct().groupBy(*by, "product_id").agg(F.count("*").alias("n"))
    order = Window.partitionBy(*by).orderBy(F.desc("n"), "product_id")
    totals = buyers.groupBy(*by).agg(F.sum("n").alias("all"))
    first = buyers.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    return first.join(totals, by or F.lit(True)).select(*by, "product_id", "place", (F.col("n") / F.col("all")).alias("share"))


def recommend(known: DataFrame, offers: int = OFFERS) -> DataFrame:
    """(customer_unique_id, rank, product_id): the best ``offers`` products new to each person.

    A person who has bought n products looks at the n + ``offers`` most popular
    ones, so enough new ones are left among them wherever they exist.
    """
    known = stored(known, "known_purchases")
    owned = known.select("person", "product_id").distinct()
    loyalty = F.broadcast(stored(seller_loyalty(known), "seller_loyalty"))

    def best(by: list[str]) -> DataFrame:
        reach = known.groupBy("person", *by).agg((F.count_distinct("product_id") + offers).cast("int").alias("reach"))
        farthest = reach.agg(F.max("reach")).first()[0] or 0
        looked = reach.select("person", *by, F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("place"))
        return looked.join(_ranked(known, by, farthest), [*by, "place"])

    popular = best([]).join(loyalty, F.lit(True)).select("person", "product_id", ((1 - F.col("loyalty")) * F.col("share")).alias("score"))
    familiar = (best(["seller_id"]).join(loyalty.where("loyalty > 0"), F.lit(True))
                .select("person", "product_id", (F.col("loyalty") * F.col("share")).alias("score")))
    scored = popular.unionByName(familiar).groupBy("person", "product_id").agg(F.sum("score").alias("score"))
    order = Window.partitionBy("person").orderBy(F.desc("score"), "product_id")
    return (scored.join(owned, ["person", "product_id"], "left_anti").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= offers).select(F.col("person").alias("customer_unique_id"), "rank", "product_id"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products to offer each buyer known by May 2018, for campaigns."""
    return recommend(known_purchases(Tables(spark, data_dir)))
