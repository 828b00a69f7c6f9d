"""Customer analytics: monthly KPIs, repurchase timing, cohorts, RFM and timing.

A *person* is ``customer_unique_id``; each order has its own buyer record, so
people are reached through the buyers table. Orders without a person are left
out of every per-person measure. Date-quality flags never remove an order
from counts, revenue or repurchase measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import month_start, rate, seconds_between
from orderlens.operators.lifecycle import with_parsed_dates
from orderlens.operators.ranking import exact_quantiles, running_position
from orderlens.model import DATE_COLUMNS
from orderlens.plans.marts import ORDER_MART_SQL_CTE, build_order_mart, person_of_record
from orderlens.session import stored
from orderlens.sources import Tables

MONEY38 = "decimal(38,2)"


def person_orders(t: Tables) -> DataFrame:
    """Orders of any status with a purchase time and a known person:
    ``order_id``, ``customer_unique_id``, ``purchase_ts``, ``month``."""
    orders = with_parsed_dates(t.orders.select("order_id", "customer_id",
                                               DATE_COLUMNS["purchase"]),
                               {"purchase": DATE_COLUMNS["purchase"]})
    return (orders.join(person_of_record(t.buyers), "customer_id", "inner")
                  .where(F.col("purchase_ts").isNotNull()
                         & F.col("customer_unique_id").isNotNull())
                  .select("order_id", "customer_unique_id", "purchase_ts",
                          month_start("purchase_ts").alias("month")))


def month_offset(later: str, earlier: str):
    """Calendar months from ``earlier`` to ``later`` (both dates)."""
    return ((F.year(later) - F.year(earlier)) * 12
            + F.month(later) - F.month(earlier)).cast("int")


PO_SQL = """po AS (
  SELECT order_id, customer_unique_id, purchase_ts, payment_value, is_completed,
         CAST(date_trunc('month', purchase_ts) AS DATE) AS month
  FROM mart WHERE purchase_ts IS NOT NULL AND customer_unique_id IS NOT NULL)"""

# ---------------------------------------------------------------- monthly KPIs


def monthly_kpis_of(mart: DataFrame) -> DataFrame:
    completed = mart.where(F.col("is_completed") & F.col("purchase_ts").isNotNull())
    return (completed.groupBy(month_start("purchase_ts").alias("month"))
                     .agg(F.count(F.lit(1)).alias("order_cnt"),
                          F.count_distinct("customer_unique_id").alias("customer_cnt"),
                          F.coalesce(F.sum("payment_value"), F.lit(0))
                           .cast(MONEY38).alias("revenue"))
                     .withColumn("avg_order_value", rate("revenue", "order_cnt"))
                     .orderBy("month"))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, buyers, revenue and average order value per purchase month."""
    return monthly_kpis_of(build_order_mart(Tables(spark, data_dir)))


MONTHLY_KPIS_SQL = f"""
WITH {ORDER_MART_SQL_CTE}
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS order_cnt,
       count(DISTINCT customer_unique_id) AS customer_cnt,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS revenue,
       round(CAST(coalesce(sum(payment_value), 0) AS DOUBLE) / count(*), 6) AS avg_order_value
FROM mart WHERE is_completed AND purchase_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

# ---------------------------------------------------------------- repurchase timing


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a person's previous order to the next, by order number (2nd, 3rd, ...).

    Orders are numbered per person by (purchase time, order id) with the
    distributed ``running_position``, so one very active person does not end
    up in a single task; medians are exact and distributed as well.
    """
    po = person_orders(Tables(spark, data_dir))
    ranked = running_position(po, ["customer_unique_id"], ["purchase_ts", "order_id"],
                              carry=["purchase_ts"])
    # Both the mean and the median are read from one stored count per gap.
    gaps = stored(ranked.where(F.col("_pos") >= 1)
                        .groupBy((F.col("_pos") + 1).cast("int").alias("order_seq"),
                                 seconds_between("purchase_ts", "prev_purchase_ts").alias("seconds"))
                        .agg(F.count(F.lit(1)).alias("n"))
                        .withColumn("days", F.col("seconds") / 86400.0), "repurchase_gaps")
    stats = gaps.groupBy("order_seq").agg(
        F.sum("n").alias("order_cnt"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n") / 86400.0).alias("avg_days"))
    medians = exact_quantiles(gaps, "days", [0.5], ["median_days"], by=["order_seq"], weight="n")
    return (stats.join(medians.select("order_seq", "median_days"), "order_seq", "left")
                 .orderBy("order_seq"))


REPURCHASE_INTERVALS_SQL = f"""
WITH {ORDER_MART_SQL_CTE}, {PO_SQL},
x AS (SELECT row_number() OVER w AS order_seq,
             (epoch(purchase_ts) - epoch(lag(purchase_ts) OVER w)) / 86400.0 AS days
      FROM po WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id))
SELECT CAST(order_seq AS INTEGER) AS order_seq, count(*) AS order_cnt, avg(days) AS avg_days,
       quantile_cont(days, 0.5) AS median_days
FROM x WHERE order_seq >= 2 GROUP BY 1 ORDER BY 1
"""

# ---------------------------------------------------------------- cohorts


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase-month cohort ordering n calendar months later.

    One shuffle by person collects the set of months each person ordered in
    (bounded by the calendar, not by the data), so no join back is needed.
    """
    po = person_orders(Tables(spark, data_dir))
    months = po.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    active = (months.select(F.array_min("months").alias("cohort_month"),
                            F.explode("months").alias("month"))
                    .select("cohort_month", month_offset("month", "cohort_month")
                            .alias("month_offset")))
    counts = active.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("customer_cnt"))
    cohort = Window.partitionBy("cohort_month")
    return (counts.withColumn("cohort_size", F.max(F.when(F.col("month_offset") == 0,
                                                          F.col("customer_cnt"))).over(cohort))
                  .withColumn("retention_rate", rate("customer_cnt", "cohort_size"))
                  .orderBy("cohort_month", "month_offset"))


COHORT_RETENTION_SQL = f"""
WITH {ORDER_MART_SQL_CTE}, {PO_SQL},
pm AS (SELECT DISTINCT customer_unique_id, month FROM po),
c AS (SELECT customer_unique_id, min(month) AS cohort FROM pm GROUP BY 1),
x AS (SELECT c.cohort, (year(pm.month) - year(c.cohort)) * 12 + month(pm.month)
             - month(c.cohort) AS off, count(*) AS n
      FROM pm JOIN c USING (customer_unique_id) GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT x.cohort AS cohort_month, CAST(off AS INTEGER) AS month_offset, n AS customer_cnt,
       s.size AS cohort_size, round(n / s.size, 6) AS retention_rate
FROM x JOIN s USING (cohort) ORDER BY 1, 2
"""


def _person_months(po: DataFrame, value_aggs) -> DataFrame:
    """Per person: ``first_month`` and one struct per month ordered in."""
    per_month = po.groupBy("customer_unique_id", "month").agg(*value_aggs)
    fields = [c for c in per_month.columns if c != "customer_unique_id"]
    return (per_month.groupBy("customer_unique_id")
                     .agg(F.min("month").alias("first_month"),
                          F.collect_list(F.struct(*fields)).alias("months"))
                     .select("first_month", F.explode("months").alias("m"))
                     .select("first_month", "m.*"))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue each first-purchase cohort brings in n months later, against its first month."""
    mart = build_order_mart(Tables(spark, data_dir))
    po = (mart.where(F.col("purchase_ts").isNotNull() & F.col("customer_unique_id").isNotNull())
              .select("customer_unique_id", month_start("purchase_ts").alias("month"),
                      F.coalesce("payment_value", F.lit(0)).alias("revenue")))
    pm = _person_months(po, [F.sum("revenue").alias("revenue")])
    per = (pm.groupBy(F.col("first_month").alias("cohort_month"),
                      month_offset("month", "first_month").alias("month_offset"))
             .agg(F.sum("revenue").cast(MONEY38).alias("revenue")))
    cohort = Window.partitionBy("cohort_month")
    return (per.withColumn("base_revenue",
                           F.max(F.when(F.col("month_offset") == 0, F.col("revenue")))
                            .over(cohort).cast(MONEY38))
               .withColumn("revenue_ratio", rate("revenue", "base_revenue"))
               .orderBy("cohort_month", "month_offset"))


COHORT_REVENUE_RETENTION_SQL = f"""
WITH {ORDER_MART_SQL_CTE}, {PO_SQL},
c AS (SELECT customer_unique_id, min(month) AS cohort FROM po GROUP BY 1),
x AS (SELECT c.cohort, (year(po.month) - year(c.cohort)) * 12 + month(po.month)
             - month(c.cohort) AS off, sum(coalesce(payment_value, 0)) AS revenue
      FROM po JOIN c USING (customer_unique_id) GROUP BY 1, 2)
SELECT x.cohort AS cohort_month, CAST(off AS INTEGER) AS month_offset,
       CAST(x.revenue AS DECIMAL(38,2)) AS revenue, CAST(b.base AS DECIMAL(38,2)) AS base_revenue,
       round(CAST(x.revenue AS DOUBLE) / nullif(CAST(b.base AS DOUBLE), 0), 6) AS revenue_ratio
FROM x JOIN (SELECT cohort, revenue AS base FROM x WHERE off = 0) b USING (cohort) ORDER BY 1, 2
"""


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning buyers and their orders per purchase month."""
    po = person_orders(Tables(spark, data_dir))
    pm = _person_months(po, [F.count(F.lit(1)).alias("orders")])
    is_new = F.col("month") == F.col("first_month")
    return (pm.groupBy("month")
              .agg(F.count_if(is_new).alias("new_customers"),
                   F.count_if(~is_new).alias("returning_customers"),
                   F.coalesce(F.sum(F.when(is_new, F.col("orders"))), F.lit(0))
                    .cast("long").alias("new_orders"),
                   F.coalesce(F.sum(F.when(~is_new, F.col("orders"))), F.lit(0))
                    .cast("long").alias("returning_orders"))
              .orderBy("month"))


NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH {ORDER_MART_SQL_CTE}, {PO_SQL},
c AS (SELECT customer_unique_id, min(month) AS first FROM po GROUP BY 1),
pm AS (SELECT customer_unique_id, month, count(*) AS n FROM po GROUP BY 1, 2)
SELECT month, count(*) FILTER (WHERE month = first) AS new_customers,
       count(*) FILTER (WHERE month > first) AS returning_customers,
       CAST(coalesce(sum(n) FILTER (WHERE month = first), 0) AS BIGINT) AS new_orders,
       CAST(coalesce(sum(n) FILTER (WHERE month > first), 0) AS BIGINT) AS returning_orders
FROM pm JOIN c USING (customer_unique_id) GROUP BY 1 ORDER BY 1
"""

# ---------------------------------------------------------------- RFM


def rfm_measures(t: Tables) -> DataFrame:
    """Per person over completed orders with a purchase time: ``recency_days``
    (days from the last purchase date to the date of the latest purchase of
    anyone), ``frequency`` and ``monetary`` (payments, NULL as 0)."""
    mart = build_order_mart(t)
    completed = mart.where(F.col("is_completed") & F.col("purchase_ts").isNotNull()
                           & F.col("customer_unique_id").isNotNull())
    # Stored, since the cut points and the scores both start from these rows.
    people = stored(completed.groupBy("customer_unique_id").agg(
        F.max("purchase_ts").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce("payment_value", F.lit(0))).cast(MONEY38).alias("monetary")), "rfm_people")
    # One row, so broadcasting it is safe at any scale.
    as_of = people.agg(F.to_date(F.max("_last")).alias("_as_of"))
    return (people.join(F.broadcast(as_of), F.lit(True), "inner")
                  .select("customer_unique_id",
                          F.datediff("_as_of", F.to_date("_last")).cast("int")
                           .alias("recency_days"),
                          "frequency", "monetary"))


RFM_MEASURES = ("recency", "frequency", "monetary")
QUINTILES = (0.2, 0.4, 0.6, 0.8)
CUT_NAMES = ("cut_20", "cut_40", "cut_60", "cut_80")


def _measures_long(people: DataFrame) -> DataFrame:
    return people.select(F.explode(F.array(
        F.struct(F.lit("recency").alias("measure"),
                 F.col("recency_days").cast("double").alias("value")),
        F.struct(F.lit("frequency").alias("measure"),
                 F.col("frequency").cast("double").alias("value")),
        F.struct(F.lit("monetary").alias("measure"),
                 F.col("monetary").cast("double").alias("value")))).alias("m")).select("m.*")


def exact_cut_points(people: DataFrame) -> DataFrame:
    """One row per measure with the exact 20/40/60/80th percentiles over people."""
    return exact_quantiles(_measures_long(people), "value", QUINTILES, CUT_NAMES,
                           by=["measure"]).select("measure", *CUT_NAMES)


def _cuts_below(value, cuts: str):
    return sum(F.when(F.col(f"{cuts}.{c}") < value, 1).otherwise(0) for c in CUT_NAMES)


def score_rfm(people: DataFrame, cuts: DataFrame) -> DataFrame:
    """Scores 1-5 by counting cut points strictly below each value; recency
    scores the other way round. Equal values always score equally."""
    wide = cuts.groupBy().pivot("measure", list(RFM_MEASURES)).agg(
        F.first(F.struct(*CUT_NAMES)))
    wide = wide.select(*[F.col(m).alias(f"_cut_{m}") for m in RFM_MEASURES])
    # Three rows pivoted into one: a proven single-row broadcast.
    scored = people.join(F.broadcast(wide), F.lit(True), "inner")
    r = (F.lit(5) - _cuts_below(F.col("recency_days").cast("double"), "_cut_recency")).cast("int")
    f = (F.lit(1) + _cuts_below(F.col("frequency").cast("double"), "_cut_frequency")).cast("int")
    m = (F.lit(1) + _cuts_below(F.col("monetary").cast("double"), "_cut_monetary")).cast("int")
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         r.alias("r_score"), f.alias("f_score"), m.alias("m_score")).withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                            F.col("m_score").cast("string")))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying person scored 1-5 on recency, frequency and spend by exact
    quintile cut points, with the three-digit segment."""
    people = rfm_measures(Tables(spark, data_dir))
    return score_rfm(people, exact_cut_points(people))


RFM_PEOPLE_SQL_CTE = f"""{ORDER_MART_SQL_CTE},
cm AS (SELECT * FROM mart WHERE is_completed AND purchase_ts IS NOT NULL
       AND customer_unique_id IS NOT NULL),
ppl AS (SELECT customer_unique_id,
          CAST(date_diff('day', CAST(max(purchase_ts) AS DATE),
               (SELECT CAST(max(purchase_ts) AS DATE) FROM cm)) AS INTEGER) AS recency_days,
          count(*) AS frequency,
          CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(38,2)) AS monetary
        FROM cm GROUP BY 1),
cuts AS (SELECT
  quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS r,
  quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS f,
  quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS m FROM ppl)"""


def _below_sql(value: str, arr: str) -> str:
    return " + ".join(f"CAST({arr}[{i}] < {value} AS INTEGER)" for i in range(1, 5))


RFM_SEGMENTS_SQL = f"""
WITH {RFM_PEOPLE_SQL_CTE},
s AS (SELECT customer_unique_id, recency_days, frequency, monetary,
        CAST(5 - ({_below_sql('CAST(recency_days AS DOUBLE)', 'r')}) AS INTEGER) AS r_score,
        CAST(1 + ({_below_sql('CAST(frequency AS DOUBLE)', 'f')}) AS INTEGER) AS f_score,
        CAST(1 + ({_below_sql('CAST(monetary AS DOUBLE)', 'm')}) AS INTEGER) AS m_score
      FROM ppl, cuts)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
  AS segment FROM s
"""

# ---------------------------------------------------------------- geography and time


def late_delivery(delivered: str = "delivered_ts", estimated: str = "estimated_ts"):
    """Delivered on a calendar day after the promised day."""
    return F.coalesce(F.to_date(delivered) > F.to_date(estimated), F.lit(False))


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, revenue and late share per buyer state."""
    t = Tables(spark, data_dir)
    states = (t.buyers.where(F.col("customer_id").isNotNull())
                      .groupBy("customer_id").agg(F.max("customer_state").alias("state")))
    mart = build_order_mart(t).join(states, "customer_id", "inner")
    late = F.col("ok_delay") & late_delivery()
    return (mart.groupBy("state")
                .agg(F.count(F.lit(1)).alias("order_cnt"),
                     F.count_if("is_completed").alias("completed_cnt"),
                     F.count_distinct("customer_unique_id").alias("customer_cnt"),
                     F.coalesce(F.sum(F.when(F.col("is_completed"), F.col("payment_value"))),
                                F.lit(0)).cast(MONEY38).alias("revenue"),
                     F.count_if(late).alias("_late"), F.count_if("ok_delay").alias("_delay"))
                .select("state", "order_cnt", "completed_cnt", "customer_cnt", "revenue",
                        rate("_late", "_delay").alias("late_rate")))


ORDERS_BY_STATE_SQL = f"""
WITH {ORDER_MART_SQL_CTE},
st AS (SELECT customer_id, max(customer_state) AS state FROM buyers
       WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT state, count(*) AS order_cnt, count(*) FILTER (WHERE is_completed) AS completed_cnt,
       count(DISTINCT customer_unique_id) AS customer_cnt,
       CAST(coalesce(sum(payment_value) FILTER (WHERE is_completed), 0) AS DECIMAL(38,2)) AS revenue,
       round(CAST(count(*) FILTER (WHERE ok_delay AND CAST(delivered_ts AS DATE)
                                   > CAST(estimated_ts AS DATE)) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE ok_delay), 0), 6) AS late_rate
FROM mart JOIN st USING (customer_id) GROUP BY 1
"""


def purchase_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by weekday (1 = Monday) and hour of the recorded purchase time."""
    orders = with_parsed_dates(Tables(spark, data_dir).orders,
                               {"purchase": DATE_COLUMNS["purchase"]})
    counts = (orders.where(F.col("purchase_ts").isNotNull())
                    .groupBy((F.weekday("purchase_ts") + 1).alias("weekday"),
                             F.hour("purchase_ts").alias("hour"))
                    .agg(F.count(F.lit(1)).alias("order_cnt")))
    # At most 7 x 24 rows, so a window over all of them is cheap.
    return (counts.withColumn("share", rate("order_cnt",
                                            F.sum("order_cnt").over(Window.partitionBy())))
                  .orderBy("weekday", "hour"))


PURCHASE_WEEKDAY_HOUR_SQL = f"""
WITH {ORDER_MART_SQL_CTE}
SELECT CAST(isodow(purchase_ts) AS INTEGER) AS weekday, CAST(hour(purchase_ts) AS INTEGER) AS hour,
       count(*) AS order_cnt,
       round(count(*) / sum(count(*)) OVER (), 6) AS share
FROM mart WHERE purchase_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def daily_orders_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue, every calendar day of the purchase span, with
    trailing seven-day sums. The day spine and the rolling window run over
    one row per calendar day, a size set by the calendar, not the data."""
    mart = build_order_mart(Tables(spark, data_dir))
    daily = (mart.where(F.col("purchase_ts").isNotNull())
                 .groupBy(F.to_date("purchase_ts").alias("day"))
                 .agg(F.count(F.lit(1)).alias("order_cnt"),
                      F.sum(F.coalesce("payment_value", F.lit(0))).cast(MONEY38)
                       .alias("revenue")))
    spine = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = (spine.join(daily, "day", "left")
                   .select("day", F.coalesce("order_cnt", F.lit(0)).cast("long").alias("order_cnt"),
                           F.coalesce("revenue", F.lit(0)).cast(MONEY38).alias("revenue")))
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return (filled.withColumn("order_cnt_7d", F.sum("order_cnt").over(trailing).cast("long"))
                  .withColumn("revenue_7d", F.sum("revenue").over(trailing).cast(MONEY38))
                  .orderBy("day"))


DAILY_ORDERS_ROLLING_SQL = f"""
WITH {ORDER_MART_SQL_CTE},
d AS (SELECT CAST(purchase_ts AS DATE) AS day, count(*) AS n,
             sum(coalesce(payment_value, 0)) AS rev FROM mart
      WHERE purchase_ts IS NOT NULL GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
fl AS (SELECT sp.day, coalesce(d.n, 0) AS n, coalesce(d.rev, 0) AS rev FROM sp LEFT JOIN d USING (day))
SELECT day, CAST(n AS BIGINT) AS order_cnt, CAST(rev AS DECIMAL(38,2)) AS revenue,
  CAST(sum(n) OVER w AS BIGINT) AS order_cnt_7d, CAST(sum(rev) OVER w AS DECIMAL(38,2)) AS revenue_7d
FROM fl WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) ORDER BY day
"""
