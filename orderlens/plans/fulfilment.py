"""Order funnel, delivery performance, lateness against reviews, and cancellations.

Durations use only orders whose dates are valid for that duration (the
quality flags); counts use every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import (
    calendar_days_between,
    is_missing,
    month_start,
    rate,
    seconds_between,
    trimmed,
)
from orderlens.model import DATE_COLUMNS
from orderlens.operators.ranking import exact_quantiles
from orderlens.plans.customers import late_delivery
from orderlens.plans.marts import (
    FLAGS_SQL_CTE,
    ORDER_MART_SQL_CTE,
    build_order_mart,
    with_quality_flags,
)
from orderlens.plans.sqlparts import missing
from orderlens.sources import Tables

STAGES = ("purchase", "approved", "carrier", "delivered")


def stage_reached() -> list:
    """Per stage, whether an order reached it: that stage's date or any later
    stage's date is present. Timestamp order is ignored."""
    present = [~is_missing(DATE_COLUMNS[s]) for s in STAGES]
    reached = []
    for i in range(len(STAGES)):
        cond = present[i]
        for later in present[i + 1:]:
            cond = cond | later
        reached.append(cond)
    return reached


def _stage_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Turn ``_s1``..``_s4`` count columns into one row per stage."""
    stage_structs = [F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"),
                              F.col(f"_s{i + 1}").alias("order_cnt"),
                              (F.col(f"_s{i}") if i else F.col("_all")).alias("_prev"))
                     for i, s in enumerate(STAGES)]
    return counts.select(*keys, "_all", F.explode(F.array(*stage_structs)).alias("x")).select(
        *keys, "x.stage_no", "x.stage", "x.order_cnt", "x._prev", "_all")


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders reaching purchase, approval, carrier hand-off and delivery, with
    step and overall conversion; one scan, one aggregate."""
    orders = Tables(spark, data_dir).orders
    counts = orders.agg(F.count(F.lit(1)).alias("_all"),
                        *[F.count_if(r).alias(f"_s{i + 1}")
                          for i, r in enumerate(stage_reached())])
    return (_stage_rows(counts, [])
            .select("stage_no", "stage", "order_cnt",
                    rate("order_cnt", "_prev").alias("step_rate"),
                    rate("order_cnt", "_all").alias("overall_rate"))
            .orderBy("stage_no"))


def _reach_sql() -> list[str]:
    pres = [f"NOT {missing(DATE_COLUMNS[s])}" for s in STAGES]
    return ["(" + " OR ".join(pres[i:]) + ")" for i in range(len(STAGES))]


_REACH = _reach_sql()

ORDER_FUNNEL_SQL = f"""
WITH c AS (SELECT count(*) AS n0, {', '.join(f'count(*) FILTER (WHERE {r}) AS n{i + 1}'
                                           for i, r in enumerate(_REACH))} FROM shop_orders)
SELECT * FROM (
{' UNION ALL '.join(
    f"SELECT {i + 1} AS stage_no, '{s}' AS stage, n{i + 1} AS order_cnt, "
    f"round(CAST(n{i + 1} AS DOUBLE) / nullif(n{i}, 0), 6) AS step_rate, "
    f"round(CAST(n{i + 1} AS DOUBLE) / nullif(n0, 0), 6) AS overall_rate FROM c"
    for i, s in enumerate(STAGES))}) ORDER BY stage_no
"""


def funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-stage funnel per purchase month."""
    orders = with_quality_flags(Tables(spark, data_dir).orders)
    counts = (orders.where(F.col("purchase_ts").isNotNull())
                    .groupBy(month_start("purchase_ts").alias("month"))
                    .agg(F.count(F.lit(1)).alias("_all"),
                         *[F.count_if(r).alias(f"_s{i + 1}")
                           for i, r in enumerate(stage_reached())]))
    return (_stage_rows(counts, ["month"])
            .select("month", "stage_no", "stage", "order_cnt",
                    rate("order_cnt", "_all").alias("overall_rate"))
            .orderBy("month", "stage_no"))


FUNNEL_BY_MONTH_SQL = f"""
WITH {FLAGS_SQL_CTE},
c AS (SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS n0,
        {', '.join(f'count(*) FILTER (WHERE {r}) AS n{i + 1}' for i, r in enumerate(_REACH))}
      FROM f WHERE purchase_ts IS NOT NULL GROUP BY 1)
SELECT * FROM (
{' UNION ALL '.join(
    f"SELECT month, {i + 1} AS stage_no, '{s}' AS stage, n{i + 1} AS order_cnt, "
    f"round(CAST(n{i + 1} AS DOUBLE) / nullif(n0, 0), 6) AS overall_rate FROM c"
    for i, s in enumerate(STAGES))}) ORDER BY month, stage_no
"""

DURATIONS = {
    "approval": ("ok_approval", "approved_ts", "purchase_ts"),
    "handoff": ("ok_handoff", "carrier_ts", "approved_ts"),
    "transit": ("ok_transit", "delivered_ts", "carrier_ts"),
    "total": ("ok_total", "delivered_ts", "purchase_ts"),
}


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stage durations (days) and late-delivery share per purchase month,
    each over the orders whose dates are valid for it."""
    orders = with_quality_flags(Tables(spark, data_dir).orders)
    aggs = []
    for name, (flag, later, earlier) in DURATIONS.items():
        days = seconds_between(later, earlier) / 86400.0
        aggs += [F.count_if(flag).alias(f"{name}_cnt"),
                 F.avg(F.when(F.col(flag), days)).alias(f"{name}_days")]
    late = F.col("ok_delay") & late_delivery()
    return (orders.where(F.col("purchase_ts").isNotNull())
                  .groupBy(month_start("purchase_ts").alias("month"))
                  .agg(F.count(F.lit(1)).alias("order_cnt"), *aggs,
                       F.count_if("ok_delay").alias("delay_cnt"), F.count_if(late).alias("_late"))
                  .withColumn("late_rate", rate("_late", "delay_cnt"))
                  .drop("_late")
                  .orderBy("month"))


DELIVERY_PERFORMANCE_SQL = f"""
WITH {FLAGS_SQL_CTE}
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS order_cnt,
  {', '.join(f"count(*) FILTER (WHERE {flag}) AS {n}_cnt, "
             f"avg((epoch({lt}) - epoch({er})) / 86400.0) FILTER (WHERE {flag}) AS {n}_days"
             for n, (flag, lt, er) in DURATIONS.items())},
  count(*) FILTER (WHERE ok_delay) AS delay_cnt,
  round(CAST(count(*) FILTER (WHERE ok_delay AND CAST(delivered_ts AS DATE)
                              > CAST(estimated_ts AS DATE)) AS DOUBLE)
        / nullif(count(*) FILTER (WHERE ok_delay), 0), 6) AS late_rate
FROM f WHERE purchase_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DELAY_BANDS = ("on_time", "1-3", "4-7", "over_7")


def delay_band(delay):
    return (F.when(delay <= 0, "on_time").when(delay <= 3, "1-3")
             .when(delay <= 7, "4-7").otherwise("over_7"))


def delay_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled review score of delivered orders by days late against the promise."""
    mart = build_order_mart(Tables(spark, data_dir))
    band = delay_band(calendar_days_between("delivered_ts", "estimated_ts"))
    band_no = F.array_position(F.array(*[F.lit(b) for b in DELAY_BANDS]), F.col("delay_band"))
    return (mart.where("ok_delay")
                .groupBy(band.alias("delay_band"))
                .agg(F.count(F.lit(1)).alias("order_cnt"),
                     F.count("review_score").alias("reviewed_cnt"),
                     F.avg("review_score").alias("avg_score"))
                .orderBy(band_no))


DELAY_VS_REVIEW_SQL = f"""
WITH {ORDER_MART_SQL_CTE},
d AS (SELECT review_score, date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE))
        AS delay FROM mart WHERE ok_delay),
bands AS (SELECT CASE WHEN delay <= 0 THEN 'on_time' WHEN delay <= 3 THEN '1-3'
                  WHEN delay <= 7 THEN '4-7' ELSE 'over_7' END AS delay_band, review_score FROM d)
SELECT delay_band, count(*) AS order_cnt, count(review_score) AS reviewed_cnt,
       avg(review_score) AS avg_score
FROM bands GROUP BY 1
ORDER BY list_position(['on_time', '1-3', '4-7', 'over_7'], delay_band)
"""


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders canceled or unavailable per purchase month (case ignored)."""
    orders = with_quality_flags(Tables(spark, data_dir).orders)
    status = F.lower(trimmed("order_status"))
    return (orders.where(F.col("purchase_ts").isNotNull())
                  .groupBy(month_start("purchase_ts").alias("month"))
                  .agg(F.count(F.lit(1)).alias("order_cnt"),
                       F.count_if(status == "canceled").alias("canceled_cnt"),
                       F.count_if(status == "unavailable").alias("unavailable_cnt"))
                  .withColumn("lost_rate", rate(F.col("canceled_cnt") + F.col("unavailable_cnt"),
                                                "order_cnt"))
                  .orderBy("month"))


CANCELLATION_RATE_BY_MONTH_SQL = f"""
WITH {FLAGS_SQL_CTE}
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS order_cnt,
  count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'canceled') AS canceled_cnt,
  count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'unavailable') AS unavailable_cnt,
  round(CAST(count(*) FILTER (WHERE lower(trim(order_status, ' ')) IN ('canceled', 'unavailable'))
        AS DOUBLE) / count(*), 6) AS lost_rate
FROM f WHERE purchase_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def promise_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the promised delivery date matched the real one, per purchase month.

    Over delivered orders whose dates are valid for lateness (``ok_delay``):
    mean promised and actual days from purchase, and the slack, the calendar
    days from delivery to the promised date (positive when early). Its exact
    median uses the skew-safe quantile operator, so a busy month is spread
    over many tasks. A large positive slack means promises are padded; a
    negative one means they are missed.
    """
    orders = with_quality_flags(Tables(spark, data_dir).orders).where("ok_delay")
    rows = orders.select(month_start("purchase_ts").alias("month"),
                         (seconds_between("estimated_ts", "purchase_ts") / 86400.0)
                         .alias("promised"),
                         (seconds_between("delivered_ts", "purchase_ts") / 86400.0)
                         .alias("actual"),
                         calendar_days_between("estimated_ts", "delivered_ts").alias("slack"))
    return slack_summary(rows, ["month"], "order_cnt").orderBy("month")


def slack_summary(rows: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Per group of ``keys``: count, mean ``promised`` and ``actual`` days, mean
    and exact median ``slack``, and the early, on-day and late shares.

    Rows are reduced once to (group, slack) with counts and sums; the means,
    shares and the skew-safe median all read that reduction (its shuffle is
    reused), so the input is scanned and joined once.
    """
    reduced = (rows.where(F.col("slack").isNotNull())
                   .groupBy(*keys, "slack")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("promised").alias("_p"),
                        F.sum("actual").alias("_a")))
    n = F.col("_n")
    per_group = reduced.groupBy(*keys).agg(
        F.sum(n).alias(count_name),
        (F.sum("_p") / F.sum(n)).alias("promised_days"),
        (F.sum("_a") / F.sum(n)).alias("actual_days"),
        (F.sum(F.col("slack") * n) / F.sum(n)).alias("slack_days"),
        F.sum(F.when(F.col("slack") > 0, n).otherwise(0)).alias("_early"),
        F.sum(F.when(F.col("slack") == 0, n).otherwise(0)).alias("_on_day"),
        F.sum(F.when(F.col("slack") < 0, n).otherwise(0)).alias("_late"))
    medians = exact_quantiles(reduced, "slack", [0.5], ["median_slack_days"], by=keys,
                              weight="_n")
    on = F.lit(True)
    for k in keys:
        on = on & F.col(f"g.{k}").eqNullSafe(F.col(f"m.{k}"))
    return (per_group.alias("g").join(medians.alias("m"), on, "left")
                     .select(*[F.col(f"g.{k}").alias(k) for k in keys], count_name,
                             "promised_days", "actual_days", "slack_days", "median_slack_days",
                             rate("_early", count_name).alias("early_rate"),
                             rate("_on_day", count_name).alias("on_day_rate"),
                             rate("_late", count_name).alias("late_rate")))


PROMISE_ACCURACY_BY_MONTH_SQL = f"""
WITH {FLAGS_SQL_CTE},
r AS (SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
             (epoch(estimated_ts) - epoch(purchase_ts)) / 86400.0 AS promised,
             (epoch(delivered_ts) - epoch(purchase_ts)) / 86400.0 AS actual,
             date_diff('day', CAST(delivered_ts AS DATE), CAST(estimated_ts AS DATE)) AS slack
      FROM f WHERE ok_delay)
SELECT month, count(*) AS order_cnt, avg(promised) AS promised_days, avg(actual) AS actual_days,
       avg(slack) AS slack_days, quantile_cont(slack, 0.5) AS median_slack_days,
       round(count(*) FILTER (WHERE slack > 0) / count(*), 6) AS early_rate,
       round(count(*) FILTER (WHERE slack = 0) / count(*), 6) AS on_day_rate,
       round(count(*) FILTER (WHERE slack < 0) / count(*), 6) AS late_rate
FROM r GROUP BY 1 ORDER BY 1
"""
