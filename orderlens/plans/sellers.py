"""Seller analytics: scorecards, monthly leaders, concentration, cohorts and lanes.

Lines lose exact repeat rows first. An order with several sellers counts
once for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    calendar_days_between,
    haversine_km,
    month_start,
    rate,
    seconds_between,
)
from orderlens.plans.customers import late_delivery, month_offset
from orderlens.plans.fulfilment import slack_summary
from orderlens.plans.integrity import zip_positions
from orderlens.plans.marts import (
    FLAGS_SQL_CTE,
    ORDER_MART_SQL_CTE,
    settled_reviews,
    with_quality_flags,
)
from orderlens.plans.products import COMPLETED_SQL, completed_orders
from orderlens.sources import Tables


def order_facts(t: Tables) -> DataFrame:
    """Per order: delivery flags, total days, lateness and settled review score."""
    flags = with_quality_flags(t.orders)
    scores = settled_reviews(t.reviews).select("order_id", "review_score")
    return (flags.join(scores, "order_id", "left")
                 .select("order_id", "customer_id", "purchase_ts", "ok_total", "ok_delay",
                         (seconds_between("delivered_ts", "purchase_ts") / 86400.0)
                         .alias("total_days"),
                         (F.col("ok_delay") & late_delivery()).alias("is_late"),
                         (seconds_between("estimated_ts", "purchase_ts") / 86400.0)
                         .alias("promised_days"),
                         calendar_days_between("estimated_ts", "delivered_ts").alias("slack_days"),
                         "review_score"))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines, orders, revenue, freight, late share and mean review."""
    t = Tables(spark, data_dir)
    per_pair = (t.lines.dropDuplicates()
                       .groupBy("seller_id", "order_id")
                       .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
                            F.sum("freight_value").alias("freight")))
    scored = per_pair.join(order_facts(t), "order_id", "inner")
    return (scored.groupBy("seller_id")
                  .agg(F.sum("lines").alias("line_cnt"),
                       F.count(F.lit(1)).alias("order_cnt"),
                       F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                       F.sum("freight").cast("decimal(28,2)").alias("freight"),
                       F.count_if("ok_delay").alias("delay_cnt"),
                       F.count_if("is_late").alias("_late"),
                       F.avg("review_score").alias("avg_score"))
                  .select("seller_id", "line_cnt", "order_cnt", "revenue", "freight", "delay_cnt",
                          rate("_late", "delay_cnt").alias("late_rate"), "avg_score"))


SELLER_SCORECARD_SQL = f"""
WITH {ORDER_MART_SQL_CTE},
sp AS (SELECT seller_id, order_id, count(*) AS lines, sum(price) AS revenue,
              sum(freight_value) AS freight
       FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2)
SELECT seller_id, CAST(sum(lines) AS BIGINT) AS line_cnt, count(*) AS order_cnt,
       sum(revenue) AS revenue, sum(freight) AS freight,
       count(*) FILTER (WHERE ok_delay) AS delay_cnt,
       round(CAST(count(*) FILTER (WHERE ok_delay AND CAST(delivered_ts AS DATE)
                                   > CAST(estimated_ts AS DATE)) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE ok_delay), 0), 6) AS late_rate,
       avg(review_score) AS avg_score
FROM sp JOIN mart USING (order_id) GROUP BY 1
"""


def top_sellers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sellers with the highest item revenue per month, completed orders."""
    t = Tables(spark, data_dir)
    lines = t.lines.dropDuplicates().join(completed_orders(t), "order_id", "inner")
    per_seller = lines.groupBy("month", "seller_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("line_cnt"))
    rank = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return (per_seller.withColumn("seller_rank", F.row_number().over(rank))
                      .where(F.col("seller_rank") <= 10)
                      .select("month", "seller_rank", "seller_id", "revenue", "line_cnt")
                      .orderBy("month", "seller_rank"))


TOP_SELLERS_BY_MONTH_SQL = f"""
WITH {COMPLETED_SQL},
ps AS (SELECT co.month, l.seller_id, sum(l.price) AS revenue, count(*) AS line_cnt
       FROM (SELECT DISTINCT * FROM order_lines) l JOIN co ON l.order_id = co.order_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, seller_id)
        AS seller_rank FROM ps)
SELECT month, CAST(seller_rank AS INTEGER) AS seller_rank, seller_id, revenue, line_cnt
FROM r WHERE seller_rank <= 10 ORDER BY 1, 2
"""


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 and top-10 seller shares of lines and the Gini coefficient.

    The Gini sum over sellers sorted by line count is computed from the
    distinct line-count values and their frequencies (ranks of tied sellers
    form an arithmetic run), so no window ever orders all sellers.
    """
    per_seller = (Tables(spark, data_dir).lines.dropDuplicates()
                  .groupBy("seller_id").agg(F.count(F.lit(1)).alias("x")))
    values = per_seller.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # One row per distinct line count: at most about sqrt(2 * lines) rows.
    asc = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    desc = Window.orderBy(F.col("x").desc()).rowsBetween(Window.unboundedPreceding, -1)
    values = (values.withColumn("_below", F.coalesce(F.sum("c").over(asc), F.lit(0)))
                    .withColumn("_above", F.coalesce(F.sum("c").over(desc), F.lit(0))))
    rank_sum = F.col("c") * F.col("_below") + F.col("c") * (F.col("c") + 1) / 2
    top10 = F.greatest(F.lit(0), F.least(F.col("c"), F.lit(10) - F.col("_above")))
    agg = values.agg(F.sum("c").alias("n"), F.sum(F.col("x") * F.col("c")).alias("total"),
                     F.sum(F.col("x") * rank_sum).alias("s"), F.max("x").alias("top1"),
                     F.sum(top10 * F.col("x")).alias("top10"))
    n, total = F.col("n").cast("double"), F.col("total").cast("double")
    gini = F.lit(2.0) * F.col("s") / (n * total) - (n + 1) / n
    return agg.select(F.coalesce("n", F.lit(0)).cast("long").alias("seller_cnt"),
                      rate("top1", "total").alias("top1_share"),
                      rate("top10", "total").alias("top10_share"),
                      F.round(F.when(total > 0, gini), 6).alias("gini"))


SELLER_CONCENTRATION_SQL = """
WITH x AS (SELECT seller_id, count(*) AS x FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS i, row_number() OVER (ORDER BY x DESC) AS j FROM x),
a AS (SELECT count(*) AS n, sum(x) AS total, sum(i * x) AS s, max(x) AS top1,
             sum(x) FILTER (WHERE j <= 10) AS top10 FROM r)
SELECT n AS seller_cnt, round(top1 / nullif(total, 0), 6) AS top1_share,
       round(top10 / nullif(total, 0), 6) AS top10_share,
       round(CASE WHEN total > 0 THEN 2.0 * s / (n * total) - (n + 1.0) / n END, 6) AS gini
FROM a
"""


def seller_activity_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers by month of first sale, and how many still sell n months later."""
    t = Tables(spark, data_dir)
    months = (with_quality_flags(t.orders).where(F.col("purchase_ts").isNotNull())
              .select("order_id", month_start("purchase_ts").alias("month")))
    sales = t.lines.select("seller_id", "order_id").distinct().join(months, "order_id", "inner")
    per_seller = sales.groupBy("seller_id").agg(F.collect_set("month").alias("months"))
    active = per_seller.select(F.array_min("months").alias("cohort_month"),
                               F.explode("months").alias("month"))
    counts = (active.groupBy("cohort_month",
                             month_offset("month", "cohort_month").alias("month_offset"))
                    .agg(F.count(F.lit(1)).alias("active_sellers")))
    cohort = Window.partitionBy("cohort_month")
    return (counts.withColumn("cohort_size", F.max(F.when(F.col("month_offset") == 0,
                                                          F.col("active_sellers"))).over(cohort))
                  .withColumn("active_rate", rate("active_sellers", "cohort_size"))
                  .orderBy("cohort_month", "month_offset"))


SELLER_ACTIVITY_COHORTS_SQL = f"""
WITH {FLAGS_SQL_CTE},
sm AS (SELECT DISTINCT l.seller_id, CAST(date_trunc('month', f.purchase_ts) AS DATE) AS month
       FROM (SELECT DISTINCT * FROM order_lines) l JOIN f ON l.order_id = f.order_id
       WHERE f.purchase_ts IS NOT NULL),
c AS (SELECT seller_id, min(month) AS cohort FROM sm GROUP BY 1),
x AS (SELECT c.cohort, (year(sm.month) - year(c.cohort)) * 12 + month(sm.month) - month(c.cohort)
        AS off, count(*) AS n FROM sm JOIN c USING (seller_id) GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT x.cohort AS cohort_month, CAST(off AS INTEGER) AS month_offset, n AS active_sellers,
       s.size AS cohort_size, round(n / s.size, 6) AS active_rate
FROM x JOIN s USING (cohort) ORDER BY 1, 2
"""


def seller_buyer_pairs(t: Tables) -> DataFrame:
    """Distinct (order, seller) pairs whose order, buyer record and seller all
    exist, with both ends' state and zip prefix and the order's delivery facts."""
    pairs = t.lines.select("order_id", "seller_id").distinct()
    buyers = (t.buyers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                      .agg(F.max(F.struct("customer_state", "customer_zip_code_prefix"))
                            .alias("_b")))
    sellers = (t.sellers.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
                        .agg(F.max(F.struct("seller_state", "seller_zip_code_prefix"))
                              .alias("_s")))
    facts = order_facts(t).join(buyers, "customer_id", "inner")
    return (pairs.join(facts, "order_id", "inner").join(sellers, "seller_id", "inner")
                 .select("order_id", "seller_id", "_s.seller_state", "_s.seller_zip_code_prefix",
                         "_b.customer_state", "_b.customer_zip_code_prefix",
                         "ok_total", "ok_delay", "total_days", "is_late", "promised_days",
                         "slack_days"))


def state_delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery time and lateness for each seller-state to buyer-state lane."""
    pairs = seller_buyer_pairs(Tables(spark, data_dir))
    return (pairs.groupBy("seller_state", "customer_state")
                 .agg(F.count(F.lit(1)).alias("pair_cnt"),
                      F.count_if("ok_total").alias("total_cnt"),
                      F.avg(F.when(F.col("ok_total"), F.col("total_days"))).alias("total_days"),
                      F.count_if("ok_delay").alias("delay_cnt"),
                      F.count_if("is_late").alias("_late"))
                 .withColumn("late_rate", rate("_late", "delay_cnt"))
                 .drop("_late"))


def estimate_accuracy_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the promised delivery date fell from the real one on each
    seller-state to buyer-state lane.

    Over (order, seller) pairs of orders whose dates are valid for lateness:
    mean promised and actual days from purchase, and the slack, the calendar
    days from delivery to the promised date (positive when early), with its
    exact median. A few lanes carry most of the traffic, so the median comes
    from the skew-safe quantile operator, which spreads a busy lane over
    many tasks instead of sorting it in one.
    """
    pairs = (seller_buyer_pairs(Tables(spark, data_dir)).where("ok_delay")
             .select("seller_state", "customer_state", F.col("promised_days").alias("promised"),
                     F.col("total_days").alias("actual"), F.col("slack_days").alias("slack")))
    return slack_summary(pairs, ["seller_state", "customer_state"], "pair_cnt").select(
        "seller_state", "customer_state", "pair_cnt", "promised_days", "actual_days",
        "slack_days", "median_slack_days", "late_rate")


PAIRS_SQL_CTE = f"""{FLAGS_SQL_CTE},
pr AS (SELECT DISTINCT order_id, seller_id FROM order_lines),
pb AS (SELECT customer_id, max(customer_state) AS customer_state,
              max(customer_zip_code_prefix) AS customer_zip FROM buyers
       WHERE customer_id IS NOT NULL GROUP BY 1),
ps AS (SELECT seller_id, max(seller_state) AS seller_state, max(seller_zip_code_prefix) AS seller_zip
       FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1),
pairs AS (SELECT ps.seller_state, pb.customer_state, ps.seller_zip, pb.customer_zip,
                 f.ok_total, f.ok_delay,
                 (epoch(f.delivered_ts) - epoch(f.purchase_ts)) / 86400.0 AS total_days,
                 f.ok_delay AND CAST(f.delivered_ts AS DATE) > CAST(f.estimated_ts AS DATE) AS is_late,
                 (epoch(f.estimated_ts) - epoch(f.purchase_ts)) / 86400.0 AS promised_days,
                 date_diff('day', CAST(f.delivered_ts AS DATE), CAST(f.estimated_ts AS DATE))
                   AS slack_days
          FROM pr JOIN f ON pr.order_id = f.order_id JOIN pb ON f.customer_id = pb.customer_id
          JOIN ps ON pr.seller_id = ps.seller_id)"""

STATE_DELIVERY_LANES_SQL = f"""
WITH {PAIRS_SQL_CTE}
SELECT seller_state, customer_state, count(*) AS pair_cnt,
       count(*) FILTER (WHERE ok_total) AS total_cnt,
       avg(total_days) FILTER (WHERE ok_total) AS total_days,
       count(*) FILTER (WHERE ok_delay) AS delay_cnt,
       round(CAST(count(*) FILTER (WHERE is_late) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE ok_delay), 0), 6) AS late_rate
FROM pairs GROUP BY 1, 2
"""

ESTIMATE_ACCURACY_BY_LANE_SQL = f"""
WITH {PAIRS_SQL_CTE}
SELECT seller_state, customer_state, count(*) AS pair_cnt, avg(promised_days) AS promised_days,
       avg(total_days) AS actual_days, avg(slack_days) AS slack_days,
       quantile_cont(slack_days, 0.5) AS median_slack_days,
       round(count(*) FILTER (WHERE slack_days < 0) / count(*), 6) AS late_rate
FROM pairs WHERE ok_delay GROUP BY 1, 2
"""


DISTANCE_BANDS = (("0-50", 0, 50), ("50-200", 50, 200), ("200-500", 200, 500),
                  ("500-1000", 500, 1000), ("1000+", 1000, None))


def distance_band(km):
    band = None
    for name, _, hi in DISTANCE_BANDS:
        cond = F.lit(True) if hi is None else km < F.lit(float(hi))
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return band


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery time and lateness by great-circle distance between seller and buyer."""
    t = Tables(spark, data_dir)
    pos = zip_positions(t.geolocation)
    sp = pos.select(F.col("zip_prefix").alias("seller_zip_code_prefix"),
                    F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    bp = pos.select(F.col("zip_prefix").alias("customer_zip_code_prefix"),
                    F.col("lat").alias("_blat"), F.col("lng").alias("_blng"))
    pairs = (seller_buyer_pairs(t).join(sp, "seller_zip_code_prefix", "inner")
                                  .join(bp, "customer_zip_code_prefix", "inner"))
    km = haversine_km("_slat", "_slng", "_blat", "_blng")
    order = F.array_position(F.array(*[F.lit(b[0]) for b in DISTANCE_BANDS]),
                             F.col("distance_band"))
    return (pairs.groupBy(distance_band(km).alias("distance_band"))
                 .agg(F.count(F.lit(1)).alias("pair_cnt"),
                      F.avg(F.when(F.col("ok_total"), F.col("total_days"))).alias("total_days"),
                      F.count_if("is_late").alias("_late"), F.count_if("ok_delay").alias("_delay"))
                 .select("distance_band", "pair_cnt", "total_days",
                         rate("_late", "_delay").alias("late_rate"))
                 .orderBy(order))


SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH {PAIRS_SQL_CTE},
pos AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat,
               avg(geolocation_lng) AS lng FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
d AS (SELECT p.*, 2 * 6371.0 * asin(least(1.0, sqrt(
          pow(sin((radians(b.lat) - radians(s.lat)) / 2), 2)
          + cos(radians(s.lat)) * cos(radians(b.lat))
            * pow(sin((radians(b.lng) - radians(s.lng)) / 2), 2)))) AS km
      FROM pairs p JOIN pos s ON p.seller_zip = s.z JOIN pos b ON p.customer_zip = b.z),
bd AS (SELECT *, CASE WHEN km < 50 THEN '0-50' WHEN km < 200 THEN '50-200'
                      WHEN km < 500 THEN '200-500' WHEN km < 1000 THEN '500-1000'
                      ELSE '1000+' END AS distance_band FROM d)
SELECT distance_band, count(*) AS pair_cnt, avg(total_days) FILTER (WHERE ok_total) AS total_days,
       round(CAST(count(*) FILTER (WHERE is_late) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE ok_delay), 0), 6) AS late_rate
FROM bd GROUP BY 1
"""


TREND_MONTHS = 3


def seller_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review score per seller against the seller's own previous three months.

    Orders are a seller's (order, seller) pairs from lines without exact
    repeats, in the order's purchase month, that carry a settled review
    score. Per seller and month: reviewed orders, mean score and low-score
    (1 or 2) share; then the mean score over the seller's reviewed orders in
    the three calendar months before, and the change against it. The window
    runs over one row per seller and month, so a seller with a large share
    of all lines still adds only a few dozen rows to it.
    """
    t = Tables(spark, data_dir)
    pairs = t.lines.select("seller_id", "order_id").distinct()
    facts = order_facts(t).where(F.col("review_score").isNotNull()
                                 & F.col("purchase_ts").isNotNull())
    monthly = (pairs.join(facts, "order_id", "inner")
                    .groupBy("seller_id", month_start("purchase_ts").alias("month"))
                    .agg(F.count(F.lit(1)).alias("review_cnt"),
                         F.sum("review_score").alias("_score_sum"),
                         F.count_if(F.col("review_score") <= 2).alias("_low")))
    index = F.year("month") * 12 + F.month("month")
    before = (Window.partitionBy("seller_id").orderBy(index)
                    .rangeBetween(-TREND_MONTHS, -1))
    prev_cnt = F.sum("review_cnt").over(before)
    prev_avg = F.sum("_score_sum").over(before) / prev_cnt
    avg_score = F.col("_score_sum") / F.col("review_cnt")
    return (monthly.select("seller_id", "month", "review_cnt", avg_score.alias("avg_score"),
                           rate("_low", "review_cnt").alias("low_rate"),
                           F.coalesce(prev_cnt, F.lit(0)).cast("long").alias("prev_review_cnt"),
                           prev_avg.alias("prev_avg_score"))
                   .withColumn("score_change", F.col("avg_score") - F.col("prev_avg_score")))


SELLER_REVIEW_TREND_SQL = f"""
WITH {ORDER_MART_SQL_CTE},
sp AS (SELECT DISTINCT seller_id, order_id FROM order_lines),
m AS (SELECT seller_id, CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
             count(*) AS review_cnt, sum(review_score) AS score_sum,
             count(*) FILTER (WHERE review_score <= 2) AS low
      FROM sp JOIN mart USING (order_id)
      WHERE review_score IS NOT NULL AND purchase_ts IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, sum(review_cnt) OVER p AS prev_cnt, sum(score_sum) OVER p AS prev_sum FROM m
      WINDOW p AS (PARTITION BY seller_id ORDER BY year(month) * 12 + month(month)
                   RANGE BETWEEN {TREND_MONTHS} PRECEDING AND 1 PRECEDING))
SELECT seller_id, month, review_cnt, score_sum / review_cnt AS avg_score,
       round(low / review_cnt, 6) AS low_rate, CAST(coalesce(prev_cnt, 0) AS BIGINT) AS prev_review_cnt,
       prev_sum / prev_cnt AS prev_avg_score, score_sum / review_cnt - prev_sum / prev_cnt AS score_change
FROM w
"""


def freight_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """What shipping costs by great-circle distance between seller and buyer.

    Over order lines without exact repeats whose order, buyer record and
    seller exist and whose two zip prefixes have a position: per distance
    band, lines, price and freight totals, freight as a share of what buyers
    pay, and freight per kilogram over the lines whose product weight is
    known. Every side table is reduced to one row per key before its join.
    """
    t = Tables(spark, data_dir)
    pos = zip_positions(t.geolocation)
    orders = t.orders.select("order_id", "customer_id").distinct()
    buyers = (t.buyers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                      .agg(F.max("customer_zip_code_prefix").alias("_bz")))
    sellers = (t.sellers.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
                        .agg(F.max("seller_zip_code_prefix").alias("_sz")))
    weights = (t.products.where(F.col("product_id").isNotNull()).groupBy("product_id")
                         .agg(F.max("product_weight_g").alias("_g")))
    bpos = pos.select(F.col("zip_prefix").alias("_bz"), F.col("lat").alias("_blat"),
                      F.col("lng").alias("_blng"))
    spos = pos.select(F.col("zip_prefix").alias("_sz"), F.col("lat").alias("_slat"),
                      F.col("lng").alias("_slng"))
    lines = (t.lines.dropDuplicates()
                    .join(orders, "order_id", "inner").join(buyers, "customer_id", "inner")
                    .join(sellers, "seller_id", "inner")
                    .join(bpos, "_bz", "inner").join(spos, "_sz", "inner")
                    .join(weights, "product_id", "left"))
    km = haversine_km("_slat", "_slng", "_blat", "_blng")
    freight, price = F.col("freight_value"), F.col("price")
    weighed = F.col("_g").isNotNull()
    order = F.array_position(F.array(*[F.lit(b[0]) for b in DISTANCE_BANDS]),
                             F.col("distance_band"))
    return (lines.groupBy(distance_band(km).alias("distance_band"))
                 .agg(F.count(F.lit(1)).alias("line_cnt"),
                      F.sum(price).alias("price_total"), F.sum(freight).alias("freight_total"),
                      F.count_if(weighed).alias("weighed_cnt"),
                      F.sum(F.when(weighed, freight)).alias("_wf"),
                      F.sum("_g").alias("_wg"))
                 .select("distance_band", "line_cnt", "price_total", "freight_total",
                         rate("freight_total", F.col("price_total") + F.col("freight_total"))
                         .alias("freight_share"),
                         "weighed_cnt",
                         F.round(F.try_divide(F.col("_wf").cast("double"),
                                              F.col("_wg").cast("double") / 1000.0), 6)
                         .alias("freight_per_kg"))
                 .orderBy(order))


FREIGHT_BY_DISTANCE_BAND_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
b AS (SELECT customer_id, max(customer_zip_code_prefix) AS bz FROM buyers
      WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT seller_id, max(seller_zip_code_prefix) AS sz FROM sellers
      WHERE seller_id IS NOT NULL GROUP BY 1),
w AS (SELECT product_id, max(product_weight_g) AS g FROM products
      WHERE product_id IS NOT NULL GROUP BY 1),
pos AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat,
               avg(geolocation_lng) AS lng FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
d AS (SELECT l.price, l.freight_value, w.g, 2 * 6371.0 * asin(least(1.0, sqrt(
          pow(sin((radians(bp.lat) - radians(sp.lat)) / 2), 2)
          + cos(radians(sp.lat)) * cos(radians(bp.lat))
            * pow(sin((radians(bp.lng) - radians(sp.lng)) / 2), 2)))) AS km
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN o ON l.order_id = o.order_id
      JOIN b ON o.customer_id = b.customer_id JOIN s ON l.seller_id = s.seller_id
      JOIN pos bp ON b.bz = bp.z JOIN pos sp ON s.sz = sp.z
      LEFT JOIN w ON l.product_id = w.product_id),
bd AS (SELECT *, CASE WHEN km < 50 THEN '0-50' WHEN km < 200 THEN '50-200'
                      WHEN km < 500 THEN '200-500' WHEN km < 1000 THEN '500-1000'
                      ELSE '1000+' END AS distance_band FROM d)
SELECT distance_band, count(*) AS line_cnt, sum(price) AS price_total,
       sum(freight_value) AS freight_total,
       round(CAST(sum(freight_value) AS DOUBLE)
             / nullif(CAST(sum(price) + sum(freight_value) AS DOUBLE), 0), 6) AS freight_share,
       count(*) FILTER (WHERE g IS NOT NULL) AS weighed_cnt,
       round(CAST(sum(freight_value) FILTER (WHERE g IS NOT NULL) AS DOUBLE)
             / nullif(CAST(sum(g) AS DOUBLE) / 1000.0, 0), 6) AS freight_per_kg
FROM bd GROUP BY 1
ORDER BY list_position(['0-50', '50-200', '200-500', '500-1000', '1000+'], distance_band)
"""
