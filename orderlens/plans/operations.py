"""Where orders, sellers and buyers get stuck: backlog, causes of delay, churn, answers to reviews."""

from __future__ import annotations

import unicodedata
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from orderlens.functions import calendar_days_between, month_start, parse_ts, seconds_between
from orderlens.operators.ranking import exact_quantiles
from orderlens.plans.customers import late_delivery
from orderlens.plans.marts import FLAGS_SQL_CTE, with_quality_flags
from orderlens.plans.products import CATEGORY_SQL_CTE, product_categories
from orderlens.session import stored
from orderlens.sources import Tables
from orderlens.sources.published import write_and_publish


def fulfilment_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders waiting for approval, hand-over and delivery at the end of each day.

    An order without a date for a stage has reached it when a later stage has
    one. Orders are reduced to moves per day before anything is added up, so the
    running sums go over one row per calendar day.
    """
    orders = with_quality_flags(Tables(spark, data_dir).orders).withColumn("status", F.trim(F.coalesce("order_status", F.lit(""))))
    kept = orders.where(F.col("purchase_ts").isNotNull() & ~F.col("status").isin("canceled", "unavailable")
                        & ~((F.col("status") == "delivered") & F.col("delivered_ts").isNull()))
    bought, approved, carrier, delivered = (F.to_date(f"{c}_ts") for c in ("purchase", "approved", "carrier", "delivered"))
    reached = lambda day: F.when(day.isNotNull(), F.greatest(bought, day))
    stages = F.array(bought, reached(F.least(approved, carrier, delivered)), reached(F.least(carrier, delivered)), reached(delivered))
    moves = (kept.select(F.posexplode(stages).alias("stage", "day")).where("day IS NOT NULL").groupBy("day")
             .agg(*[F.count_if(F.col("stage") == i).alias(f"s{i}") for i in range(4)]))
    days = (kept.agg(F.min(bought).alias("a"), F.max(bought).alias("b")).where("a IS NOT NULL")
            .select(F.explode(F.sequence("a", "b")).alias("day")))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = [F.sum(F.coalesce(f"s{i}", F.lit(0))).over(until) for i in range(4)]
    return days.join(moves, "day", "left").select(
        "day", (total[0] - total[1]).alias("awaiting_approval"), (total[1] - total[2]).alias("awaiting_carrier"),
        (total[2] - total[3]).alias("in_transit")).orderBy("day")


FULFILMENT_BACKLOG_DAILY_SQL = f"""
WITH {FLAGS_SQL_CTE},
b AS (SELECT CAST(purchase_ts AS DATE) AS p,
        greatest(CAST(purchase_ts AS DATE), least(CAST(approved_ts AS DATE), CAST(carrier_ts AS DATE), CAST(delivered_ts AS DATE))) AS a0,
        greatest(CAST(purchase_ts AS DATE), least(CAST(carrier_ts AS DATE), CAST(delivered_ts AS DATE))) AS c0,
        greatest(CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS d0,
        approved_ts, carrier_ts, delivered_ts
      FROM f WHERE purchase_ts IS NOT NULL AND coalesce(trim(order_status, ' '), '') NOT IN ('canceled', 'unavailable')
        AND NOT (coalesce(trim(order_status, ' '), '') = 'delivered' AND delivered_ts IS NULL)),
s AS (SELECT p, CASE WHEN coalesce(approved_ts, carrier_ts, delivered_ts) IS NOT NULL THEN a0 END AS a,
        CASE WHEN coalesce(carrier_ts, delivered_ts) IS NOT NULL THEN c0 END AS c,
        CASE WHEN delivered_ts IS NOT NULL THEN d0 END AS d FROM b),
days AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT day, count(*) FILTER (WHERE a IS NULL OR a > day) AS awaiting_approval,
       count(*) FILTER (WHERE a <= day AND (c IS NULL OR c > day)) AS awaiting_carrier,
       count(*) FILTER (WHERE c <= day AND (d IS NULL OR d > day)) AS in_transit
FROM days JOIN s ON s.p <= day GROUP BY day ORDER BY day
"""


def late_delivery_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, late orders by who caused the delay: seller, carrier, both or unknown."""
    t = Tables(spark, data_dir)
    late = with_quality_flags(t.orders).where(F.col("ok_delay") & late_delivery())
    limits = t.lines.groupBy("order_id").agg(F.max(parse_ts("shipping_limit_date")).alias("limit_ts"))
    days_late = calendar_days_between("delivered_ts", "estimated_ts")
    handover = calendar_days_between("carrier_ts", "limit_ts")
    unknown = F.col("carrier_ts").isNull() | F.col("is_carrier_suspect") | F.col("limit_ts").isNull()
    cause = (F.when(unknown, "unknown").when(handover <= 0, "carrier").when(handover >= days_late, "seller").otherwise("both"))
    grouped = (late.join(limits, "order_id", "left")
               .groupBy(month_start("purchase_ts").alias("month"), cause.alias("cause"))
               .agg(F.count("*").alias("late_orders"), F.avg(days_late).alias("avg_days_late")))
    whole = F.sum("late_orders").over(Window.partitionBy("month"))
    return grouped.select("month", "cause", "late_orders", (F.col("late_orders") / whole).alias("share"), "avg_days_late")


LATE_DELIVERY_CAUSE_SQL = f"""
WITH {FLAGS_SQL_CTE},
l AS (SELECT order_id, max(strptime(nullif(trim(shipping_limit_date, ' '), ''), '%Y-%m-%d %H:%M:%S')) AS limit_ts
      FROM order_lines GROUP BY 1),
d AS (SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, carrier_ts, is_carrier_suspect, limit_ts,
        CAST(delivered_ts AS DATE) - CAST(estimated_ts AS DATE) AS days_late,
        CAST(carrier_ts AS DATE) - CAST(limit_ts AS DATE) AS handover
      FROM f LEFT JOIN l USING (order_id) WHERE ok_delay AND CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE)),
c AS (SELECT month, days_late, CASE WHEN carrier_ts IS NULL OR is_carrier_suspect OR limit_ts IS NULL THEN 'unknown'
        WHEN handover <= 0 THEN 'carrier' WHEN handover >= days_late THEN 'seller' ELSE 'both' END AS cause FROM d)
SELECT month, cause, count(*) AS late_orders, count(*) / CAST(sum(count(*)) OVER (PARTITION BY month) AS DOUBLE) AS share,
       avg(days_late) AS avg_days_late FROM c GROUP BY 1, 2
"""

CHURN_MONTHS = (3, 6, 12)


def seller_churn_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sellers still selling some months after their first sale, per first month.

    A seller's last sale tells whether they sold at or after any month, so
    lines are reduced to two months per seller.
    """
    t = Tables(spark, data_dir)
    sold = with_quality_flags(t.orders).where("purchase_ts IS NOT NULL").select("order_id", month_start("purchase_ts").alias("month"))
    sellers = (t.lines.select("seller_id", "order_id").distinct().join(sold, "order_id")
               .groupBy("seller_id").agg(F.min("month").alias("cohort_month"), F.max("month").alias("last")))
    cohorts = sellers.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size"), F.max("last").alias("latest"),
        *[F.avg((F.col("last") >= F.add_months("cohort_month", m)).cast("int")).alias(f"m{m}") for m in CHURN_MONTHS])
    latest = F.max("latest").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return cohorts.withColumn("latest", latest).select(
        "cohort_month", "cohort_size",
        *[F.when(F.add_months("cohort_month", m) <= F.col("latest"), F.col(f"m{m}")).alias(f"share_{m}m") for m in CHURN_MONTHS])


SELLER_CHURN_BY_COHORT_SQL = f"""
WITH s AS (SELECT l.seller_id, CAST(date_trunc('month', strptime(nullif(trim(o.order_purchase_timestamp, ' '), ''), '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
           FROM order_lines l JOIN shop_orders o USING (order_id) WHERE nullif(trim(o.order_purchase_timestamp, ' '), '') IS NOT NULL),
p AS (SELECT seller_id, min(month) AS cohort_month, max(month) AS last FROM s GROUP BY 1)
SELECT cohort_month, count(*) AS cohort_size, {", ".join(
    f"CASE WHEN cohort_month + INTERVAL {m} MONTH <= (SELECT max(month) FROM s) "
    f"THEN avg(CASE WHEN last >= cohort_month + INTERVAL {m} MONTH THEN 1.0 ELSE 0 END) END AS share_{m}m" for m in CHURN_MONTHS)}
FROM p GROUP BY cohort_month
"""


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a review request to the buyer's first answer, per month and score."""
    reviews = Tables(spark, data_dir).reviews.select(
        "review_id", "review_score", parse_ts("review_creation_date").alias("created"), parse_ts("review_answer_timestamp").alias("answered"))
    first = (reviews.where("answered >= created").groupBy("review_id", "created", "review_score")
             .agg(F.min("answered").alias("answered")))
    days = (seconds_between("answered", "created") / 86400.0).alias("days")
    counted = stored(first.select(month_start("created").alias("month"), "review_score", days)
                     .groupBy("month", "review_score", "days").agg(F.count("*").alias("n")), "review_response_time")
    keys = ["month", "review_score"]
    means = counted.groupBy(*keys).agg(F.sum("n").alias("answer_cnt"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"))
    medians = exact_quantiles(counted, "days", [0.5], ["median_days"], by=keys, weight="n").drop("_n")
    return means.join(medians, keys).select(*keys, "answer_cnt", "avg_days", "median_days")


REVIEW_RESPONSE_TIME_SQL = """
WITH r AS (SELECT review_id, review_score,
             strptime(nullif(trim(review_creation_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS created,
             strptime(nullif(trim(review_answer_timestamp, ' '), ''), '%Y-%m-%d %H:%M:%S') AS answered FROM order_reviews),
f AS (SELECT review_id, created, review_score, min(answered) AS answered FROM r WHERE answered >= created GROUP BY 1, 2, 3),
d AS (SELECT CAST(date_trunc('month', created) AS DATE) AS month, review_score, date_diff('second', created, answered) / 86400.0 AS days FROM f)
SELECT month, review_score, count(*) AS answer_cnt, avg(days) AS avg_days, quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days
FROM d GROUP BY 1, 2
"""


def letter_words(text: str | None) -> set[str]:
    """Different words of letters, without accents and case."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.category(c).startswith("M"))
    return set("".join(c if c.isalpha() else " " for c in plain.lower()).split())


@F.pandas_udf(ArrayType(StringType()))
def review_words(titles: pd.Series, messages: pd.Series) -> pd.Series:
    return pd.Series([sorted(letter_words(a) | letter_words(b)) for a, b in zip(titles, messages)], dtype=object)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much oftener each word occurs in low reviews (1 or 2) than in others."""
    text = ["review_comment_title", "review_comment_message"]
    reviews = Tables(spark, data_dir).reviews.select("review_id", "review_score", *text).where(F.coalesce(*text).isNotNull()).distinct()
    worded = stored(reviews.select((F.col("review_score") <= 2).alias("low"), review_words(*text).alias("words"))
                    .where(F.size("words") > 0), "complaint_terms")
    all_low, all_other = worded.agg(F.count_if("low"), F.count_if(~F.col("low"))).first()
    counts = (worded.select("low", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count_if("low").alias("low_cnt"), F.count_if(~F.col("low")).alias("other_cnt")))
    share = lambda c, n: (F.col(c) + 0.5) / (n + 1)
    return counts.withColumn("log_ratio", F.log(share("low_cnt", all_low) / share("other_cnt", all_other)))


def basket_value_by_state_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value and items per order from each seller state to each buyer state."""
    t = Tables(spark, data_dir)
    orders = with_quality_flags(t.orders).where("is_completed").select("order_id", "customer_id")
    places = orders.join(t.buyers.select("customer_id", "customer_state"), "customer_id").drop("customer_id")
    per_order = (t.lines.dropDuplicates().join(t.sellers.select("seller_id", "seller_state"), "seller_id")
                 .groupBy("order_id", "seller_state")
                 .agg(F.count("*").alias("lines"), F.sum(F.col("price") + F.col("freight_value")).alias("value")))
    return (per_order.join(places, "order_id").groupBy("customer_state", "seller_state")
            .agg(F.count("*").alias("order_cnt"), F.avg(F.col("value").cast("double")).alias("avg_order_value"),
                 F.avg("lines").alias("avg_items")))


BASKET_VALUE_BY_STATE_PAIR_SQL = """
SELECT customer_state, seller_state, count(DISTINCT order_id) AS order_cnt,
       CAST(sum(price + freight_value) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       count(*) / CAST(count(DISTINCT order_id) AS DOUBLE) AS avg_items
FROM (SELECT DISTINCT * FROM order_lines) JOIN shop_orders USING (order_id)
JOIN buyers USING (customer_id) JOIN sellers USING (seller_id)
WHERE trim(order_status, ' ') = 'delivered' GROUP BY 1, 2
"""


def completed_sales(t: Tables) -> DataFrame:
    """One row per completed order with lines and category: month, state, customer_unique_id,
    category, lines, price and ``stands``, which is 1 on one row of each order."""
    orders = with_quality_flags(t.orders).where(F.col("is_completed") & F.col("purchase_ts").isNotNull())
    orders = (orders.join(t.buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
              .select("order_id", "customer_unique_id", month_start("purchase_ts").alias("month"),
                      F.coalesce("customer_state", F.lit("unknown")).alias("state")))
    per_category = (t.lines.dropDuplicates().join(product_categories(t), "product_id", "left")
                    .groupBy("order_id", F.coalesce("category", F.lit("unknown")).alias("category"))
                    .agg(F.count("*").alias("lines"), F.sum("price").alias("price")))
    # An order has at most as many rows here as there are categories.
    per_order = per_category.groupBy("order_id").agg(F.collect_list(F.struct("category", "lines", "price")).alias("parts"))
    return (per_order.join(orders, "order_id")
            .select("month", "state", "customer_unique_id", F.posexplode("parts").alias("i", "part"))
            .select("month", "state", "customer_unique_id", "part.*", (F.col("i") == 0).cast("int").alias("stands")))


def build_dashboard_cube(t: Tables) -> DataFrame:
    """Orders, buyers, lines and revenue by month, buyer state and category, with all subtotals.

    A NULL dimension is summed over. One row of each order stands for it where
    categories are summed over, so orders are counted by adding up. Buyers need a
    distinct count: all sales of one are brought together before they are
    repeated for the subtotals, so only totals are shuffled after that.
    """
    sales, dimensions = completed_sales(t), ("month", "state", "category")
    types = dict(sales.dtypes)
    added = lambda: [F.sum(c).alias(c) for c in ("orders", "stands", "lines", "price")]
    # At most a row per month, state and category is left of a person, however much they bought.
    bought = sales.withColumn("orders", F.lit(1)).groupBy("customer_unique_id", *dimensions).agg(*added())
    groups = [F.struct(*[(F.col(c) if kept else F.lit(None).cast(types[c])).alias(c) for c, kept in zip(dimensions, some)])
              for some in product((True, False), repeat=len(dimensions))]
    per_buyer = (bought.repartition("customer_unique_id").withColumn("group", F.explode(F.array(*groups)))
                 .groupBy("customer_unique_id", "group").agg(*added()))
    cube = per_buyer.groupBy("group").agg(*added(), F.count("customer_unique_id").alias("buyer_cnt"))
    return cube.select("group.*", F.when(F.col("group.category").isNull(), F.col("stands")).otherwise(F.col("orders")).alias("order_cnt"),
                       "buyer_cnt", F.col("lines").alias("line_cnt"), F.col("price").cast("decimal(28,2)").alias("revenue"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one table a dashboard reads, published for it; see ``build_dashboard_cube``."""
    return write_and_publish(build_dashboard_cube(Tables(spark, data_dir)), "dashboard_cube")


DASHBOARD_CUBE_SQL = f"""
WITH {CATEGORY_SQL_CTE},
o AS (SELECT order_id, customer_unique_id, coalesce(customer_state, 'unknown') AS state,
        CAST(date_trunc('month', strptime(nullif(trim(order_purchase_timestamp, ' '), ''), '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
      FROM shop_orders LEFT JOIN buyers USING (customer_id)
      WHERE trim(order_status, ' ') = 'delivered' AND nullif(trim(order_purchase_timestamp, ' '), '') IS NOT NULL)
SELECT month, state, category, count(DISTINCT order_id) AS order_cnt, count(DISTINCT customer_unique_id) AS buyer_cnt,
       count(*) AS line_cnt, sum(price) AS revenue
FROM cl JOIN o USING (order_id) GROUP BY CUBE (month, state, category)
"""


def repurchase_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people who bought again by each day after a late or punctual first delivery.

    People observed only briefly count as long as they were observed (the
    Kaplan-Meier estimate). People are reduced to counts per day before the
    running products.
    """
    t = Tables(spark, data_dir)
    orders = (with_quality_flags(t.orders).where("purchase_ts IS NOT NULL")
              .join(t.buyers.select("customer_id", "customer_unique_id"), "customer_id").where("customer_unique_id IS NOT NULL"))
    facts = F.struct("purchase_ts", "order_id", "delivered_ts", "ok_delay", late_delivery().alias("late"))
    first = (orders.groupBy("customer_unique_id").agg(F.min(facts).alias("f")).where("f.ok_delay")
             .select("customer_unique_id", "f.delivered_ts", "f.late"))
    again = (orders.select("customer_unique_id", "purchase_ts").join(first, "customer_unique_id")
             .where("purchase_ts > delivered_ts").groupBy("customer_unique_id").agg(F.min("purchase_ts").alias("next_ts")))
    end = with_quality_flags(t.orders).agg(F.max("purchase_ts").alias("end_ts"))
    watched = first.join(again, "customer_unique_id", "left").join(F.broadcast(end), F.to_date("delivered_ts") <= F.to_date("end_ts"))
    until = watched.withColumn("until_ts", F.coalesce("next_ts", "end_ts"))
    per_day = (until.groupBy(F.when(F.col("late"), "late").otherwise("on_time").alias("delivery"),
                             calendar_days_between("until_ts", "delivered_ts").cast("int").alias("day"))
               .agg(F.count("*").alias("people"), F.count("next_ts").alias("rebuyers")))
    group = Window.partitionBy("delivery")
    at_risk = F.sum("people").over(group.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    so_far = group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stay = 1 - F.col("rebuyers") / F.col("at_risk")
    # The logarithm of 0 is NULL, which a sum would skip.
    still = F.when(F.min(stay).over(so_far) <= 0, 0.0).otherwise(F.exp(F.sum(F.log(stay)).over(so_far)))
    return (per_day.withColumn("at_risk", at_risk).withColumn("repurchase_share", 1 - still).where("rebuyers > 0")
            .select("delivery", "day", "at_risk", "rebuyers", "repurchase_share"))


REPURCHASE_AFTER_DELIVERY_SQL = f"""
WITH {FLAGS_SQL_CTE},
po AS (SELECT customer_unique_id AS person, f.* FROM f JOIN buyers USING (customer_id)
      WHERE customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL),
e AS (SELECT max(purchase_ts) AS end_ts FROM f),
first_orders AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person ORDER BY purchase_ts, order_id) AS rn FROM po)
      WHERE rn = 1 AND ok_delay AND CAST(delivered_ts AS DATE) <= (SELECT CAST(end_ts AS DATE) FROM e)),
n AS (SELECT a.person, any_value(a.delivered_ts) AS delivered_ts, any_value(a.estimated_ts) AS estimated_ts, min(po.purchase_ts) AS next_ts
      FROM first_orders a LEFT JOIN po ON po.person = a.person AND po.purchase_ts > a.delivered_ts GROUP BY 1),
d AS (SELECT CASE WHEN CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE) THEN 'late' ELSE 'on_time' END AS delivery,
        CAST(coalesce(next_ts, end_ts) AS DATE) - CAST(delivered_ts AS DATE) AS day, next_ts FROM n, e),
c AS (SELECT delivery, CAST(day AS INTEGER) AS day, count(*) AS people, count(next_ts) AS rebuyers FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(people) OVER (PARTITION BY delivery ORDER BY day DESC) AS BIGINT) AS at_risk FROM c)
SELECT delivery, day, at_risk, rebuyers, share AS repurchase_share FROM (
  SELECT *, 1 - product(1 - rebuyers / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY delivery ORDER BY day) AS share FROM r)
WHERE rebuyers > 0
"""
