"""Payment analytics: type mix, instalments by value, and reconciliation with lines.

Exact repeat payment rows (double loads) are dropped first; a re-sent payment
with another value is a different row and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import rate, trimmed
from orderlens.plans.marts import line_totals, payment_totals
from orderlens.sources import Tables


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use and value of each payment type, with mean instalments and value share."""
    pays = Tables(spark, data_dir).payments.dropDuplicates()
    per_type = pays.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_cnt"),
        F.count_distinct("order_id").alias("order_cnt"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").cast("double").alias("avg_installments"))
    # One row per payment type: a window over all of them is cheap.
    return per_type.withColumn(
        "value_share", rate("total_value", F.sum("total_value").over(Window.partitionBy())))


PAYMENT_TYPE_MIX_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payments),
t AS (SELECT payment_type, count(*) AS payment_cnt, count(DISTINCT order_id) AS order_cnt,
             sum(payment_value) AS total_value,
             CAST(avg(payment_installments) AS DOUBLE) AS avg_installments
      FROM p GROUP BY 1)
SELECT *, round(CAST(total_value AS DOUBLE) / nullif(CAST(sum(total_value) OVER () AS DOUBLE), 0), 6)
  AS value_share FROM t
"""

VALUE_BANDS = (("<50", 0, 50), ("50-100", 50, 100), ("100-200", 100, 200),
               ("200-500", 200, 500), ("500+", 500, None))


def value_band(value):
    band = None
    for name, _, hi in VALUE_BANDS:
        cond = F.lit(True) if hi is None else value < F.lit(hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return band


def installments_by_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """How card payments are spread over instalments, by payment value band."""
    pays = Tables(spark, data_dir).payments.dropDuplicates().where(
        F.col("payment_type") == "credit_card")
    order = F.array_position(F.array(*[F.lit(b[0]) for b in VALUE_BANDS]), F.col("value_band"))
    return (pays.groupBy(value_band(F.col("payment_value")).alias("value_band"))
                .agg(F.count(F.lit(1)).alias("payment_cnt"),
                     F.avg("payment_installments").cast("double").alias("avg_installments"),
                     F.max("payment_installments").alias("max_installments"),
                     F.count_if(F.col("payment_installments") == 1).alias("_single"))
                .withColumn("single_share", rate("_single", "payment_cnt"))
                .drop("_single")
                .orderBy(order))


INSTALLMENTS_BY_VALUE_BAND_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payments WHERE payment_type = 'credit_card'),
b AS (SELECT CASE WHEN payment_value < 50 THEN '<50' WHEN payment_value < 100 THEN '50-100'
                  WHEN payment_value < 200 THEN '100-200' WHEN payment_value < 500 THEN '200-500'
                  ELSE '500+' END AS value_band, payment_installments FROM p)
SELECT value_band, count(*) AS payment_cnt, CAST(avg(payment_installments) AS DOUBLE)
       AS avg_installments, max(payment_installments) AS max_installments,
       round(CAST(count(*) FILTER (WHERE payment_installments = 1) AS DOUBLE) / count(*), 6)
       AS single_share
FROM b GROUP BY 1
ORDER BY list_position(['<50', '50-100', '100-200', '200-500', '500+'], value_band)
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments do not add up to their line prices plus freight."""
    t = Tables(spark, data_dir)
    lines = line_totals(t.lines).select("order_id", F.col("item_value").alias("_lines"),
                                        F.col("item_cnt").alias("_nl"))
    paid = payment_totals(t.payments).select("order_id", F.col("payment_value").alias("_paid"),
                                             F.col("payment_cnt").alias("_np"))
    joined = (t.orders.select("order_id", "order_status")
                      .join(lines, "order_id", "left").join(paid, "order_id", "left")
                      .where(F.col("_nl").isNotNull() | F.col("_np").isNotNull()))
    line_total = F.coalesce("_lines", F.lit(0)).cast("decimal(29,2)")
    paid_total = F.coalesce("_paid", F.lit(0)).cast("decimal(28,2)")
    return (joined.select("order_id", trimmed("order_status").alias("order_status"),
                          line_total.alias("line_total"), paid_total.alias("paid_total"))
                  .where(F.col("line_total") != F.col("paid_total"))
                  .withColumn("difference",
                              (F.col("paid_total") - F.col("line_total")).cast("decimal(30,2)")))


PAYMENT_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, sum(price + freight_value) AS v, count(*) AS n
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS v, count(*) AS n
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT o.order_id, trim(o.order_status, ' ') AS order_status,
       CAST(coalesce(l.v, 0) AS DECIMAL(29,2)) AS line_total,
       CAST(coalesce(p.v, 0) AS DECIMAL(28,2)) AS paid_total,
       CAST(coalesce(p.v, 0) - coalesce(l.v, 0) AS DECIMAL(30,2)) AS difference
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN p ON o.order_id = p.order_id
WHERE (l.n IS NOT NULL OR p.n IS NOT NULL) AND coalesce(l.v, 0) <> coalesce(p.v, 0)
"""


def installments_vs_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether orders paid in many instalments end lost more often.

    Per order, the largest instalment count among its payments (exact
    repeat rows dropped); per such count: orders, lost orders (status
    canceled or unavailable, case and outer spaces ignored) and delivered
    orders, with their shares. Orders without a payment row are left out.
    Payments are reduced to one row per order before the join, so an order
    with very many payment rows costs one row in the shuffle.
    """
    t = Tables(spark, data_dir)
    per_order = (t.payments.dropDuplicates().groupBy("order_id")
                  .agg(F.max("payment_installments").alias("installments")))
    status = F.lower(trimmed("order_status"))
    orders = t.orders.select("order_id", status.alias("status"))
    return (per_order.join(orders, "order_id", "inner")
                     .groupBy("installments")
                     .agg(F.count(F.lit(1)).alias("order_cnt"),
                          F.count_if(F.col("status").isin("canceled", "unavailable"))
                           .alias("lost_cnt"),
                          F.count_if(F.col("status") == "delivered").alias("delivered_cnt"))
                     .select("installments", "order_cnt", "lost_cnt",
                             rate("lost_cnt", "order_cnt").alias("lost_rate"), "delivered_cnt",
                             rate("delivered_cnt", "order_cnt").alias("delivered_rate"))
                     .orderBy(F.col("installments").asc_nulls_last()))


INSTALLMENTS_VS_LOST_ORDERS_SQL = """
WITH p AS (SELECT order_id, max(payment_installments) AS installments
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
o AS (SELECT order_id, lower(trim(order_status, ' ')) AS status FROM shop_orders)
SELECT installments, count(*) AS order_cnt,
       count(*) FILTER (WHERE status IN ('canceled', 'unavailable')) AS lost_cnt,
       round(count(*) FILTER (WHERE status IN ('canceled', 'unavailable')) / count(*), 6) AS lost_rate,
       count(*) FILTER (WHERE status = 'delivered') AS delivered_cnt,
       round(count(*) FILTER (WHERE status = 'delivered') / count(*), 6) AS delivered_rate
FROM p JOIN o USING (order_id) GROUP BY 1 ORDER BY 1 NULLS LAST
"""
