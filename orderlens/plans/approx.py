"""Approximate aggregates for dashboards and very large inputs.

Both sketches are mergeable, fixed-size aggregation buffers (HyperLogLog++
for distinct counts, Greenwald-Khanna summaries for quantiles), so they are
combined map-side and never hold a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import month_start, seconds_between
from orderlens.plans.customers import (
    CUT_NAMES,
    QUINTILES,
    _measures_long,
    person_orders,
    rfm_measures,
)
from orderlens.plans.marts import with_quality_flags
from orderlens.sources import Tables

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact orders and approximate distinct buyers per purchase month."""
    po = person_orders(Tables(spark, data_dir))
    return (po.groupBy("month")
              .agg(F.count(F.lit(1)).alias("order_cnt"),
                   F.approx_count_distinct("customer_unique_id", DISTINCT_RSD)
                    .alias("approx_customers"))
              .orderBy("month"))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total delivery days per month."""
    orders = with_quality_flags(Tables(spark, data_dir).orders).where("ok_total")
    days = seconds_between("delivered_ts", "purchase_ts") / 86400.0
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (orders.groupBy(month_start("purchase_ts").alias("month"))
                  .agg(F.count(F.lit(1)).alias("order_cnt"), q.alias("_q"))
                  .select("month", "order_cnt", F.col("_q")[0].alias("p50_days"),
                          F.col("_q")[1].alias("p90_days"), F.col("_q")[2].alias("p99_days"))
                  .orderBy("month"))


def approx_rfm_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quintile cut points of recency, frequency and spend over people."""
    people = _measures_long(rfm_measures(Tables(spark, data_dir)))
    q = F.percentile_approx("value", list(QUINTILES), QUANTILE_ACCURACY)
    return (people.groupBy("measure").agg(q.alias("_q"))
                  .select("measure", *[F.col("_q")[i].cast("double").alias(n)
                                       for i, n in enumerate(CUT_NAMES)]))
