"""Raw-data validation of the five core order tables.

Volume, logical keys, join fan-out, buyer identity, missing values, status
consistency and out-of-order lifecycle dates. Every check reads the raw
tables as loaded: nothing is cleaned beforehand, because cleaning would
change what the checks are meant to see (an empty status and a NULL one are
different findings). Detail listings keep the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import model
from orderlens.model import DATE_COLUMNS, ORDER_COLUMNS
from orderlens.operators.lifecycle import (
    gap_distribution,
    gap_stats,
    is_before,
    reversal_counts,
    reversed_rows,
    status_exceptions,
    with_parsed_dates,
)
from orderlens.operators.profiling import (
    fanout_histogram,
    identity_profile,
    key_uniqueness as key_profile,
    missing_profile as missing_profile_op,
    multiplicity,
    row_counts,
    union_all,
)
from orderlens.functions import trimmed
from orderlens.plans.sqlparts import ORDER8, ORDERS_TS, missing, secs
from orderlens.sources import Tables

# ---------------------------------------------------------------- volume and keys

KEY_LABELS = {
    model.ORDERS: "shop_orders.order_id",
    model.BUYERS: "buyers.customer_id",
    model.LINES: "order_lines.order_id + order_item_id",
    model.PAYMENTS: "order_payments.order_id + payment_sequential",
    model.REVIEWS: "order_reviews.review_id + order_id",
}


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the five core tables as loaded, smallest first."""
    t = Tables(spark, data_dir)
    return row_counts({name: t.get(name) for name in model.CORE_TABLES})


TABLE_ROW_COUNTS_SQL = """
SELECT table_name, row_count FROM (
  SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
  UNION ALL SELECT 'buyers', count(*) FROM buyers
  UNION ALL SELECT 'order_lines', count(*) FROM order_lines
  UNION ALL SELECT 'order_payments', count(*) FROM order_payments
  UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews)
ORDER BY row_count, table_name
"""


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct logical keys for each core table; a double load
    shows as duplicate_rows equal to the table's size."""
    t = Tables(spark, data_dir)
    return union_all(key_profile(t.get(name), model.KEYS[name], KEY_LABELS[name])
                     for name in model.CORE_TABLES)


KEY_UNIQUENESS_SQL = """
SELECT 'shop_orders.order_id' AS name, count(*) AS total_rows,
       count(DISTINCT order_id) AS unique_keys,
       count(*) - count(DISTINCT order_id) AS duplicate_rows FROM shop_orders
UNION ALL
SELECT 'buyers.customer_id', count(*), count(DISTINCT customer_id),
       count(*) - count(DISTINCT customer_id) FROM buyers
UNION ALL
SELECT 'order_lines.order_id + order_item_id', count(*),
       count(DISTINCT struct_pack(a := order_id, b := order_item_id)),
       count(*) - count(DISTINCT struct_pack(a := order_id, b := order_item_id)) FROM order_lines
UNION ALL
SELECT 'order_payments.order_id + payment_sequential', count(*),
       count(DISTINCT struct_pack(a := order_id, b := payment_sequential)),
       count(*) - count(DISTINCT struct_pack(a := order_id, b := payment_sequential))
FROM order_payments
UNION ALL
SELECT 'order_reviews.review_id + order_id', count(*),
       count(DISTINCT struct_pack(a := review_id, b := order_id)),
       count(*) - count(DISTINCT struct_pack(a := review_id, b := order_id)) FROM order_reviews
"""


def item_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many (order_id, order_item_id) keys occur once, twice, ...: every key
    at 2 means a whole double load, a few means scattered repeats."""
    return multiplicity(Tables(spark, data_dir).lines, model.KEYS[model.LINES])


def payment_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """As item_key_multiplicity, for (order_id, payment_sequential)."""
    return multiplicity(Tables(spark, data_dir).payments, model.KEYS[model.PAYMENTS])


def review_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """As item_key_multiplicity, for (review_id, order_id)."""
    return multiplicity(Tables(spark, data_dir).reviews, model.KEYS[model.REVIEWS])


def _multiplicity_sql(table: str, key: str) -> str:
    return (f"SELECT n AS row_cnt_per_key, count(*) AS key_cnt FROM "
            f"(SELECT count(*) AS n FROM {table} GROUP BY {key}) GROUP BY n ORDER BY 1")


ITEM_KEY_MULTIPLICITY_SQL = _multiplicity_sql("order_lines", "order_id, order_item_id")
PAYMENT_KEY_MULTIPLICITY_SQL = _multiplicity_sql("order_payments", "order_id, payment_sequential")
REVIEW_KEY_MULTIPLICITY_SQL = _multiplicity_sql("order_reviews", "review_id, order_id")

# ---------------------------------------------------------------- fan-out and identity


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of line rows per order id: the fan-out of joining lines to orders."""
    return multiplicity(Tables(spark, data_dir).lines, ["order_id"],
                        "rows_per_order", "order_cnt")


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of payment rows per order id."""
    return multiplicity(Tables(spark, data_dir).payments, ["order_id"],
                        "rows_per_order", "order_cnt")


def _per_order_sql(table: str) -> str:
    return (f"SELECT n AS rows_per_order, count(*) AS order_cnt FROM "
            f"(SELECT count(*) AS n FROM {table} GROUP BY order_id) GROUP BY n ORDER BY 1")


ITEMS_PER_ORDER_SQL = _per_order_sql("order_lines")
PAYMENTS_PER_ORDER_SQL = _per_order_sql("order_payments")


def reviews_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of reviews per order row, orders without a review included."""
    t = Tables(spark, data_dir)
    return fanout_histogram(t.orders, t.reviews, "order_id", "review_id",
                            "review_cnt", "order_cnt")


REVIEWS_PER_ORDER_SQL = """
WITH r AS (SELECT order_id, count(review_id) AS c FROM order_reviews GROUP BY order_id)
SELECT CAST(coalesce(r.c, 0) AS BIGINT) AS review_cnt, count(*) AS order_cnt
FROM shop_orders o LEFT JOIN r ON o.order_id = r.order_id
GROUP BY 1 ORDER BY 1
"""


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer records against the people behind them, and records with no person."""
    return identity_profile(Tables(spark, data_dir).buyers, "customer_id", "customer_unique_id")


CUSTOMER_IDENTITY_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT customer_id) AS customer_id_cnt,
       count(DISTINCT customer_unique_id) AS unique_customer_cnt,
       count(*) - count(customer_unique_id) AS null_cnt
FROM buyers
"""


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of buyer records per person; all NULL persons form one group."""
    return multiplicity(Tables(spark, data_dir).buyers, ["customer_unique_id"],
                        "customer_id_cnt", "customer_cnt")


ORDERS_PER_CUSTOMER_SQL = """
SELECT n AS customer_id_cnt, count(*) AS customer_cnt
FROM (SELECT count(*) AS n FROM buyers GROUP BY customer_unique_id)
GROUP BY n ORDER BY 1
"""

# ---------------------------------------------------------------- missing values and status

MISSING_COLUMNS = {
    "order_status_null_cnt": "order_status",
    "purchase_timestamp_null_cnt": DATE_COLUMNS["purchase"],
    "approved_at_null_cnt": DATE_COLUMNS["approved"],
    "carrier_date_null_cnt": DATE_COLUMNS["carrier"],
    "customer_date_null_cnt": DATE_COLUMNS["delivered"],
    "estimated_date_null_cnt": DATE_COLUMNS["estimated"],
}
STATUS_MISSING_COLUMNS = {k: MISSING_COLUMNS[k] for k in
                          ("approved_at_null_cnt", "carrier_date_null_cnt",
                           "customer_date_null_cnt")}


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing status and lifecycle dates over all orders, in one scan."""
    return missing_profile_op(Tables(spark, data_dir).orders, MISSING_COLUMNS)


MISSING_PROFILE_SQL = "SELECT count(*) AS total_orders, " + ", ".join(
    f"count(*) FILTER (WHERE {missing(src)}) AS {name}"
    for name, src in MISSING_COLUMNS.items()) + " FROM shop_orders"


def missing_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing approval, carrier and delivery dates per trimmed status: a
    structural gap (nothing shipped yet) looks different from an error."""
    return missing_profile_op(Tables(spark, data_dir).orders, STATUS_MISSING_COLUMNS,
                              total_name="order_cnt", by="order_status")


MISSING_BY_STATUS_SQL = ("SELECT trim(order_status, ' ') AS order_status, count(*) AS order_cnt, "
                         + ", ".join(f"count(*) FILTER (WHERE {missing(src)}) AS {name}"
                                     for name, src in STATUS_MISSING_COLUMNS.items())
                         + " FROM shop_orders GROUP BY 1 ORDER BY order_cnt DESC, "
                           "order_status NULLS LAST")


def delivered_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders lacking an approval, carrier or delivery date, raw text."""
    orders = Tables(spark, data_dir).orders
    return (status_exceptions(orders, "order_status", "delivered",
                              missing_any=[DATE_COLUMNS["approved"], DATE_COLUMNS["carrier"],
                                           DATE_COLUMNS["delivered"]])
            .select(*ORDER_COLUMNS)
            .orderBy(F.col(DATE_COLUMNS["purchase"]).asc_nulls_last(), F.col("order_id")))


DELIVERED_MISSING_DATES_SQL = f"""
SELECT {ORDER8} FROM shop_orders
WHERE trim(order_status, ' ') = 'delivered'
  AND ({missing('order_approved_at')} OR {missing('order_delivered_carrier_date')}
       OR {missing('order_delivered_customer_date')})
ORDER BY order_purchase_timestamp NULLS LAST, order_id
"""


def canceled_but_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canceled orders that nonetheless carry a delivery date, raw text."""
    orders = Tables(spark, data_dir).orders
    return (status_exceptions(orders, "order_status", "canceled",
                              present=[DATE_COLUMNS["delivered"]])
            .select(*ORDER_COLUMNS)
            .orderBy(F.col(DATE_COLUMNS["delivered"]).asc_nulls_last(), F.col("order_id")))


CANCELED_BUT_DELIVERED_SQL = f"""
SELECT {ORDER8} FROM shop_orders
WHERE trim(order_status, ' ') = 'canceled' AND NOT {missing('order_delivered_customer_date')}
ORDER BY order_delivered_customer_date NULLS LAST, order_id
"""

# ---------------------------------------------------------------- date order


def dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """shop_orders plus ``purchase_ts`` ... ``estimated_ts`` (zone-less, blank NULL)."""
    return with_parsed_dates(Tables(spark, data_dir).orders, DATE_COLUMNS)


STAGE_PAIRS = {
    "approved_before_purchase_cnt": ("approved_ts", "purchase_ts"),
    "carrier_before_approved_cnt": ("carrier_ts", "approved_ts"),
    "customer_before_carrier_cnt": ("delivered_ts", "carrier_ts"),
    "estimated_before_purchase_cnt": ("estimated_ts", "purchase_ts"),
}
BEFORE_PURCHASE_PAIRS = {
    "carrier_before_purchase_cnt": ("carrier_ts", "purchase_ts"),
    "customer_before_purchase_cnt": ("delivered_ts", "purchase_ts"),
}
SEVEN_DAYS = 7 * 86400
GAP_BUCKETS = {
    "within_1_minute_cnt": (0, 60),
    "within_1_hour_cnt": (60, 3600),
    "within_1_day_cnt": (3600, 86400),
    "within_7_days_cnt": (86400, SEVEN_DAYS),
    "over_7_days_cnt": (SEVEN_DAYS, None),
}


def stage_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose later stage is stamped before an earlier one, four pairs, one scan."""
    return reversal_counts(dated_orders(spark, data_dir), STAGE_PAIRS)


STAGE_REVERSALS_SQL = f"""
WITH {ORDERS_TS}
SELECT count(*) FILTER (WHERE approved_ts < purchase_ts) AS approved_before_purchase_cnt,
       count(*) FILTER (WHERE carrier_ts < approved_ts) AS carrier_before_approved_cnt,
       count(*) FILTER (WHERE delivered_ts < carrier_ts) AS customer_before_carrier_cnt,
       count(*) FILTER (WHERE estimated_ts < purchase_ts) AS estimated_before_purchase_cnt
FROM o
"""


def carrier_before_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders handed to the carrier before payment approval, with ``time_gap``
    = approved - carrier in seconds."""
    return reversed_rows(dated_orders(spark, data_dir), "carrier_ts", "approved_ts",
                         "time_gap")


def reversal_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, mean and max of the carrier-before-approval gap."""
    return gap_stats(carrier_before_approval(spark, data_dir), "time_gap")


_GAPS_SQL = f"""WITH {ORDERS_TS},
g AS (SELECT *, {secs('approved_ts', 'carrier_ts')} AS gap FROM o WHERE carrier_ts < approved_ts)"""

REVERSAL_GAP_STATS_SQL = f"""
{_GAPS_SQL}
SELECT count(*) AS order_cnt, min(gap) AS min_time_gap, CAST(avg(gap) AS DOUBLE) AS avg_time_gap,
       max(gap) AS max_time_gap FROM g
"""


def reversal_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and five disjoint size buckets of the carrier-before-approval gap."""
    return gap_distribution(carrier_before_approval(spark, data_dir), "time_gap", GAP_BUCKETS)


REVERSAL_GAP_DISTRIBUTION_SQL = f"""
{_GAPS_SQL}
SELECT count(*) AS order_cnt, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_time_gap,
       count(*) FILTER (WHERE gap > 0 AND gap <= 60) AS within_1_minute_cnt,
       count(*) FILTER (WHERE gap > 60 AND gap <= 3600) AS within_1_hour_cnt,
       count(*) FILTER (WHERE gap > 3600 AND gap <= 86400) AS within_1_day_cnt,
       count(*) FILTER (WHERE gap > 86400 AND gap <= 604800) AS within_7_days_cnt,
       count(*) FILTER (WHERE gap > 604800) AS over_7_days_cnt
FROM g
"""


def reversal_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders handed to the carrier more than seven days before approval: the
    cases kept out of duration analysis. Largest gap first."""
    rows = reversed_rows(dated_orders(spark, data_dir), "carrier_ts", "approved_ts",
                         "time_gap", min_gap_seconds=SEVEN_DAYS)
    return (rows.select(*ORDER_COLUMNS[:7], "time_gap")
                .orderBy(F.col("time_gap").desc(), F.col("order_id")))


REVERSAL_GAP_OUTLIERS_SQL = f"""
{_GAPS_SQL}
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, gap AS time_gap
FROM g WHERE gap > 604800 ORDER BY time_gap DESC, order_id
"""


def before_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose carrier hand-off or delivery is stamped before the purchase."""
    return reversal_counts(dated_orders(spark, data_dir), BEFORE_PURCHASE_PAIRS)


BEFORE_PURCHASE_COUNTS_SQL = f"""
WITH {ORDERS_TS}
SELECT count(*) FILTER (WHERE carrier_ts < purchase_ts) AS carrier_before_purchase_cnt,
       count(*) FILTER (WHERE delivered_ts < purchase_ts) AS customer_before_purchase_cnt
FROM o
"""


def before_purchase_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a carrier date before purchase, per trimmed status."""
    orders = dated_orders(spark, data_dir)
    return (orders.where(is_before("carrier_ts", "purchase_ts"))
                  .groupBy(trimmed("order_status").alias("order_status"))
                  .agg(F.count(F.lit(1)).alias("order_cnt"))
                  .orderBy(F.col("order_cnt").desc(), F.col("order_status").asc_nulls_last()))


BEFORE_PURCHASE_BY_STATUS_SQL = f"""
WITH {ORDERS_TS}
SELECT trim(order_status, ' ') AS order_status, count(*) AS order_cnt
FROM o WHERE carrier_ts < purchase_ts
GROUP BY 1 ORDER BY order_cnt DESC, order_status NULLS LAST
"""


def delivered_before_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered before they were handed to the carrier, with the size
    of the reversal; largest first."""
    rows = reversed_rows(dated_orders(spark, data_dir), "delivered_ts", "carrier_ts",
                         "reverse_time_gap")
    return (rows.select(*ORDER_COLUMNS, "reverse_time_gap")
                .orderBy(F.col("reverse_time_gap").desc(), F.col("order_id")))


DELIVERED_BEFORE_CARRIER_SQL = f"""
WITH {ORDERS_TS}
SELECT {ORDER8}, {secs('carrier_ts', 'delivered_ts')} AS reverse_time_gap
FROM o WHERE delivered_ts < carrier_ts
ORDER BY reverse_time_gap DESC, order_id
"""
