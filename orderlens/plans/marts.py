"""Quality flags and the order and customer marts.

Raw values are never corrected and rows are never dropped: each order gets
non-NULL flags saying which analyses may use it. The order mart holds one row
per order, with every child table reduced to one row per order *before* the
join, so a multi-line, multi-payment, multi-review order is never counted
more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions import month_start, parse_ts, seconds_between, trimmed
from orderlens.model import DATE_COLUMNS
from orderlens.operators.lifecycle import is_before, with_parsed_dates
from orderlens.plans.sqlparts import ORDERS_TS, secs, ts
from orderlens.sources import Tables
from orderlens.sources.published import new_version, publish, published_root, write_and_publish

SEVERE_GAP_SECONDS = 7 * 86400

FLAG_COLUMNS = ("is_completed", "is_status_exception", "is_severe_reversal",
                "is_carrier_suspect", "ok_approval", "ok_handoff", "ok_transit",
                "ok_total", "ok_delay")

DATE_TS = ("purchase_ts", "approved_ts", "carrier_ts", "delivered_ts", "estimated_ts")


def _present(c: str):
    return F.col(c).isNotNull()


def _not_before(later: str, earlier: str):
    return F.coalesce(F.col(later) >= F.col(earlier), F.lit(False))


def with_quality_flags(orders: DataFrame) -> DataFrame:
    """Add the parsed dates (``purchase_ts`` ...) and the nine flags.

    A comparison with a missing date makes a flag false, never NULL.
    """
    df = with_parsed_dates(orders, DATE_COLUMNS).withColumn(
        "_status", trimmed("order_status"))
    completed = F.coalesce(F.col("_status") == "delivered", F.lit(False))
    exception = F.coalesce(F.col("_status") == "canceled", F.lit(False)) & _present("delivered_ts")
    severe = F.coalesce(
        is_before("carrier_ts", "approved_ts")
        & (seconds_between(F.col("approved_ts"), F.col("carrier_ts")) > SEVERE_GAP_SECONDS),
        F.lit(False))
    suspect = is_before("carrier_ts", "purchase_ts") | is_before("delivered_ts", "carrier_ts")
    df = df.withColumns({
        "is_completed": completed,
        "is_status_exception": exception,
        "is_severe_reversal": severe,
        "is_carrier_suspect": suspect,
    })
    ok_approval = _not_before("approved_ts", "purchase_ts") & ~F.col("is_severe_reversal")
    ok_handoff = (_not_before("carrier_ts", "approved_ts") & ~F.col("is_severe_reversal")
                  & ~F.col("is_carrier_suspect"))
    ok_transit = (_not_before("delivered_ts", "carrier_ts") & ~F.col("is_severe_reversal")
                  & ~F.col("is_carrier_suspect"))
    ok_total = _not_before("delivered_ts", "purchase_ts") & ~F.col("is_severe_reversal")
    ok_delay = (F.col("is_completed") & _not_before("delivered_ts", "purchase_ts")
                & _not_before("estimated_ts", "purchase_ts"))
    return df.withColumns({
        "ok_approval": ok_approval, "ok_handoff": ok_handoff, "ok_transit": ok_transit,
        "ok_total": ok_total, "ok_delay": ok_delay,
    }).drop("_status")


def order_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the flags saying which analyses may use it."""
    return with_quality_flags(Tables(spark, data_dir).orders).select("order_id", *FLAG_COLUMNS)


FLAGS_SQL_CTE = f"""{ORDERS_TS},
f0 AS (
  SELECT *, coalesce(trim(order_status, ' ') = 'delivered', false) AS is_completed,
    coalesce(trim(order_status, ' ') = 'canceled', false) AND delivered_ts IS NOT NULL
      AS is_status_exception,
    coalesce(carrier_ts < approved_ts AND {secs('approved_ts', 'carrier_ts')} > 604800, false)
      AS is_severe_reversal,
    coalesce(carrier_ts < purchase_ts, false) OR coalesce(delivered_ts < carrier_ts, false)
      AS is_carrier_suspect
  FROM o),
f AS (
  SELECT *,
    coalesce(approved_ts >= purchase_ts, false) AND NOT is_severe_reversal AS ok_approval,
    coalesce(carrier_ts >= approved_ts, false) AND NOT is_severe_reversal
      AND NOT is_carrier_suspect AS ok_handoff,
    coalesce(delivered_ts >= carrier_ts, false) AND NOT is_severe_reversal
      AND NOT is_carrier_suspect AS ok_transit,
    coalesce(delivered_ts >= purchase_ts, false) AND NOT is_severe_reversal AS ok_total,
    is_completed AND coalesce(delivered_ts >= purchase_ts, false)
      AND coalesce(estimated_ts >= purchase_ts, false) AS ok_delay
  FROM f0)"""

ORDER_QUALITY_FLAGS_SQL = f"""
WITH {FLAGS_SQL_CTE}
SELECT order_id, {', '.join(FLAG_COLUMNS)} FROM f
"""

# ---------------------------------------------------------------- reviews


def review_order_key():
    """Ordering of a review row within its order: latest answer first, then
    greatest review_id, then greatest score. A missing answer time sorts first."""
    return F.struct(parse_ts("review_answer_timestamp").alias("answered_at"),
                    F.col("review_id").alias("review_id"),
                    F.col("review_score").alias("review_score"))


def settled_reviews(reviews: DataFrame) -> DataFrame:
    """One row per order_id: ``review_cnt`` (distinct review ids) and the latest
    review's ``review_id``, ``review_score`` and ``answered_at``.

    Exact repeat rows change neither the distinct count nor the latest row,
    so no separate de-duplication pass is needed; ``max_by`` is combined
    map-side, so an order with many reviews costs one row per task.
    """
    latest = F.max_by(F.struct("review_id", "review_score", "answered_at"), "_order")
    return (reviews.where(F.col("order_id").isNotNull())
                   .withColumn("answered_at", parse_ts("review_answer_timestamp"))
                   .withColumn("_order", review_order_key())
                   .groupBy("order_id")
                   .agg(F.count_distinct("review_id").alias("review_cnt"), latest.alias("_l"))
                   .select("order_id", "review_cnt",
                           F.col("_l.review_id").alias("review_id"),
                           F.col("_l.review_score").alias("review_score"),
                           F.col("_l.answered_at").alias("answered_at")))


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle orders with several reviews: the latest one and the distinct count."""
    return settled_reviews(Tables(spark, data_dir).reviews)


SETTLED_REVIEWS_SQL_CTE = f"""rv AS (
  SELECT DISTINCT * FROM order_reviews WHERE order_id IS NOT NULL),
rk AS (
  SELECT *, {ts('review_answer_timestamp')} AS answered_at,
    row_number() OVER (PARTITION BY order_id ORDER BY {ts('review_answer_timestamp')}
                       DESC NULLS LAST, review_id DESC NULLS LAST,
                       review_score DESC NULLS LAST) AS rn,
    count(DISTINCT review_id) OVER (PARTITION BY order_id) AS review_cnt
  FROM rv),
settled AS (SELECT order_id, review_cnt, review_id, review_score, answered_at FROM rk WHERE rn = 1)"""

LATEST_REVIEW_PER_ORDER_SQL = f"""
WITH {SETTLED_REVIEWS_SQL_CTE}
SELECT order_id, review_cnt, review_id, review_score, answered_at FROM settled
"""

# ---------------------------------------------------------------- order mart


def line_totals(lines: DataFrame) -> DataFrame:
    """Per order_id, after dropping exact repeat rows: ``item_cnt`` and
    ``item_value`` = sum of price + freight."""
    return (lines.dropDuplicates()
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("item_cnt"),
                      F.sum(F.col("price") + F.col("freight_value")).alias("item_value")))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order_id, after dropping exact repeat rows: ``payment_cnt`` and
    ``payment_value``."""
    return (payments.dropDuplicates()
                    .groupBy("order_id")
                    .agg(F.count(F.lit(1)).alias("payment_cnt"),
                         F.sum("payment_value").alias("payment_value")))


def person_of_record(buyers: DataFrame) -> DataFrame:
    """customer_id -> customer_unique_id, one row per record id.

    Record ids are unique; reducing to one row anyway keeps a dirty repeat
    from multiplying orders, and costs no extra shuffle since the join needs
    buyers partitioned by customer_id regardless.
    """
    return (buyers.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id")
                  .agg(F.max("customer_unique_id").alias("customer_unique_id")))


MART_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "order_status",
                *DATE_TS, *FLAG_COLUMNS, "item_cnt", "item_value", "payment_cnt",
                "payment_value", "review_cnt", "review_score")


def build_order_mart(t: Tables) -> DataFrame:
    """One row per shop_orders row, lazily; unused child totals are pruned by
    the optimizer (each child is unique per order_id, so its left join drops
    out when none of its columns is used)."""
    orders = with_quality_flags(t.orders).withColumn("order_status", trimmed("order_status"))
    reviews = settled_reviews(t.reviews).select("order_id", "review_cnt", "review_score")
    mart = (orders.join(person_of_record(t.buyers), "customer_id", "left")
                  .join(line_totals(t.lines), "order_id", "left")
                  .join(payment_totals(t.payments), "order_id", "left")
                  .join(reviews, "order_id", "left"))
    zero = F.lit(0).cast("long")
    return mart.select(
        "order_id", "customer_id", "customer_unique_id", "order_status", *DATE_TS,
        *FLAG_COLUMNS,
        F.coalesce("item_cnt", zero).alias("item_cnt"), "item_value",
        F.coalesce("payment_cnt", zero).alias("payment_cnt"), "payment_value",
        F.coalesce("review_cnt", zero).alias("review_cnt"), "review_score")


def assert_unique_orders(orders: DataFrame) -> None:
    """Stop before writing when an order_id repeats: the mart trusts its key."""
    repeated = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > 1).limit(1).collect())
    if repeated:
        raise ValueError(f"order_id {repeated[0]['order_id']!r} repeats in shop_orders; "
                         "the order mart was not written")


def write_order_mart(mart: DataFrame, target: str) -> None:
    """Write the mart into a new folder ``target``, partitioned by purchase month.

    Rows are brought together by month first, so each task writes a few month
    folders; adaptive execution splits a busy month across tasks. Ranges would
    have to be sampled, which builds the mart twice.
    """
    (mart.withColumn("purchase_month", month_start("purchase_ts"))
         .hint("rebalance", F.col("purchase_month"))
         .write.partitionBy("purchase_month").parquet(target))


def read_order_mart(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored mart with its declared ``schema``, which an empty mart's files don't hold."""
    return spark.read.schema(schema).parquet(path).select(*MART_COLUMNS)


def store_order_mart(t: Tables, root: str) -> tuple[str, DataFrame]:
    """Check the key, then write a new version of the mart; returns its folder and its rows.

    Readers don't see it before it is published.
    """
    assert_unique_orders(t.orders)
    mart = build_order_mart(t)
    path = new_version(root, "order_mart")
    write_order_mart(mart, path)
    return path, read_order_mart(t.spark, path, mart.schema)


def order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order mart and replace the published one by it; returns the stored rows."""
    root = published_root(spark)
    path, mart = store_order_mart(Tables(spark, data_dir), root)
    publish(spark, root, {"order_mart": path})
    return mart


ORDER_MART_SQL_CTE = f"""{FLAGS_SQL_CTE},
{SETTLED_REVIEWS_SQL_CTE},
b AS (SELECT customer_id, max(customer_unique_id) AS customer_unique_id FROM buyers
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
l AS (SELECT order_id, count(*) AS item_cnt, sum(price + freight_value) AS item_value
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payment_cnt, sum(payment_value) AS payment_value
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
mart AS (
  SELECT f.order_id, f.customer_id, b.customer_unique_id, trim(f.order_status, ' ') AS order_status,
    f.purchase_ts, f.approved_ts, f.carrier_ts, f.delivered_ts, f.estimated_ts,
    {', '.join('f.' + c for c in FLAG_COLUMNS)},
    coalesce(l.item_cnt, 0) AS item_cnt, l.item_value,
    coalesce(p.payment_cnt, 0) AS payment_cnt, p.payment_value,
    coalesce(s.review_cnt, 0) AS review_cnt, s.review_score
  FROM f LEFT JOIN b ON f.customer_id = b.customer_id
  LEFT JOIN l ON f.order_id = l.order_id
  LEFT JOIN p ON f.order_id = p.order_id
  LEFT JOIN settled s ON f.order_id = s.order_id)"""

ORDER_MART_SQL = f"""
WITH {ORDER_MART_SQL_CTE}
SELECT * FROM mart
"""

# ---------------------------------------------------------------- customer mart


def build_customer_mart(mart: DataFrame) -> DataFrame:
    """One row per person with a known id, from order-mart rows."""
    return (mart.where(F.col("customer_unique_id").isNotNull())
                .groupBy("customer_unique_id")
                .agg(F.count(F.lit(1)).alias("order_cnt"),
                     F.count_if("is_completed").alias("completed_cnt"),
                     F.min("purchase_ts").alias("first_purchase"),
                     F.max("purchase_ts").alias("last_purchase"),
                     F.sum("payment_value").alias("payment_value")))


def customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person, published for readers: orders, completed orders, first and
    last purchase and total paid."""
    return write_and_publish(build_customer_mart(build_order_mart(Tables(spark, data_dir))), "customer_mart")


CUSTOMER_MART_SQL = f"""
WITH {ORDER_MART_SQL_CTE}
SELECT customer_unique_id, count(*) AS order_cnt,
       count(*) FILTER (WHERE is_completed) AS completed_cnt,
       min(purchase_ts) AS first_purchase, max(purchase_ts) AS last_purchase,
       sum(payment_value) AS payment_value
FROM mart WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""
