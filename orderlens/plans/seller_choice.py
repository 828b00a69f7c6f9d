"""Which seller to buy from: what was known of each at the time, and who is near."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import parse_ts
from orderlens.operators.nearest import nearest_places
from orderlens.operators.ranking import running_totals
from orderlens.plans.customers import late_delivery
from orderlens.plans.integrity import zip_positions
from orderlens.plans.marts import FLAGS_SQL_CTE, with_quality_flags
from orderlens.plans.sqlparts import ts
from orderlens.session import stored
from orderlens.sources import Tables

TOTALS = ("orders", "deliveries", "late", "reviews", "score")


def seller_record_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and seller: the seller's orders, punctuality and reviews from before the purchase.

    Purchases, deliveries and first answers become events in the seller's life,
    and each order takes the running totals of its own moment. Nothing that
    happened at that moment or later is in them, so models can learn from these
    figures without looking ahead.
    """
    t = Tables(spark, data_dir)
    dated = (with_quality_flags(t.orders).where("purchase_ts IS NOT NULL")
             .select("order_id", "purchase_ts", "delivered_ts", "ok_delay", late_delivery().alias("late")))
    sales = stored(t.lines.select("order_id", "seller_id").distinct().join(dated, "order_id"), "seller_sales")
    answers = (t.reviews.groupBy("review_id", "order_id", "review_score")
               .agg(F.min(parse_ts("review_answer_timestamp")).alias("answered_ts")).where("answered_ts IS NOT NULL"))

    def events(rows: DataFrame, at: str, **amounts) -> DataFrame:
        return rows.select("seller_id", F.expr(at).alias("at"), *[amounts.get(c, F.lit(0)).cast("long").alias(c) for c in TOTALS])

    one = F.lit(1)
    life = (events(sales, "purchase_ts", orders=one)
            .unionByName(events(sales.where("ok_delay"), "delivered_ts", deliveries=one, late=F.col("late")))
            # A review counts for an order that was itself placed before.
            .unionByName(events(sales.join(answers, "order_id"), "greatest(answered_ts, purchase_ts)", reviews=one, score=F.col("review_score"))))
    before = running_totals(life, ["seller_id"], "at", TOTALS).withColumnRenamed("at", "purchase_ts")
    share = lambda part, whole: F.try_divide(F.col(f"before_{part}").cast("double"), F.col(f"before_{whole}"))
    return (sales.join(before, ["seller_id", "purchase_ts"])
            .select("order_id", "seller_id", F.col("before_orders").alias("prior_orders"), F.col("before_deliveries").alias("prior_deliveries"),
                    share("late", "deliveries").alias("prior_late_rate"), F.col("before_reviews").alias("prior_reviews"),
                    share("score", "reviews").alias("prior_avg_score")))


SELLER_RECORD_AT_PURCHASE_SQL = f"""
WITH {FLAGS_SQL_CTE},
s AS (SELECT DISTINCT order_id, seller_id, purchase_ts, delivered_ts, ok_delay,
        CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE) AS late
      FROM order_lines JOIN f USING (order_id) WHERE purchase_ts IS NOT NULL),
v AS (SELECT review_id, order_id, review_score, min({ts('review_answer_timestamp')}) AS answered_ts FROM order_reviews GROUP BY 1, 2, 3),
h AS (SELECT a.order_id, a.seller_id, count(b.order_id) AS n, count(*) FILTER (WHERE b.ok_delay AND b.delivered_ts < a.purchase_ts) AS d,
        count(*) FILTER (WHERE b.ok_delay AND b.delivered_ts < a.purchase_ts AND b.late) AS l
      FROM s a LEFT JOIN s b ON a.seller_id = b.seller_id AND b.purchase_ts < a.purchase_ts GROUP BY 1, 2),
r AS (SELECT a.order_id, a.seller_id, count(*) AS n, avg(v.review_score) AS score
      FROM s a JOIN s b ON a.seller_id = b.seller_id AND b.purchase_ts < a.purchase_ts
      JOIN v ON v.order_id = b.order_id AND v.answered_ts < a.purchase_ts GROUP BY 1, 2)
SELECT h.order_id, h.seller_id, h.n AS prior_orders, h.d AS prior_deliveries, h.l / nullif(CAST(h.d AS DOUBLE), 0) AS prior_late_rate,
       coalesce(r.n, 0) AS prior_reviews, r.score AS prior_avg_score
FROM h LEFT JOIN r ON r.order_id = h.order_id AND r.seller_id = h.seller_id
"""

NEAREST = 3


def nearest_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each buyer zip prefix and product category, the three nearest sellers that offer it."""
    t = Tables(spark, data_dir)
    positions = stored(zip_positions(t.geolocation).where("lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)")
                       .select("zip_prefix", "lat", "lng"), "zip_positions")
    buyers = t.buyers.select(F.col("customer_zip_code_prefix").alias("zip_prefix")).distinct().join(positions, "zip_prefix")
    offers = (t.lines.select("product_id", "seller_id").distinct()
              .join(t.products.select("product_id", F.col("product_category_name").alias("category")), "product_id")
              .where("category IS NOT NULL").select("category", "seller_id").distinct())
    located = t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_prefix")).join(positions, "zip_prefix")
    places = offers.join(located, "seller_id").select("category", F.col("seller_id").alias("place"), "lat", "lng")
    found = nearest_places(buyers.select(F.col("zip_prefix").alias("point"), "lat", "lng"), places, NEAREST)
    return found.select(F.col("point").alias("zip_prefix"), "category", "rank", F.col("place").alias("seller_id"), "distance_km")


NEAREST_SELLERS_SQL = """
WITH pos AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
             FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
b AS (SELECT DISTINCT customer_zip_code_prefix AS zip_prefix, lat, lng FROM buyers JOIN pos ON z = customer_zip_code_prefix),
s AS (SELECT DISTINCT product_category_name AS category, seller_id, seller_zip_code_prefix AS z
      FROM order_lines JOIN products USING (product_id) JOIN sellers USING (seller_id) WHERE product_category_name IS NOT NULL),
zz AS (SELECT b.zip_prefix, p.z, round(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(p.lat) - radians(b.lat)) / 2), 2)
         + cos(radians(b.lat)) * cos(radians(p.lat)) * pow(sin((radians(p.lng) - radians(b.lng)) / 2), 2)))), 3) AS distance_km
       FROM b, pos p WHERE p.z IN (SELECT z FROM s))
SELECT zip_prefix, category, CAST(row_number() OVER w AS INTEGER) AS rank, seller_id, distance_km
FROM zz JOIN s USING (z) WINDOW w AS (PARTITION BY zip_prefix, category ORDER BY distance_km, seller_id)
QUALIFY row_number() OVER w <= 3
"""
