"""Integrity jobs: duplicates, dimension keys, orphans, fan-out and safe lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import model
from orderlens.functions import trimmed
from orderlens.operators.integrity import (
    dimension_key_profile,
    drop_exact_duplicates as drop_exact_duplicates_op,
    duplicate_audit as duplicate_audit_op,
    join_inflation as join_inflation_op,
    orphan_counts,
)
from orderlens.operators.lifecycle import with_parsed_dates
from orderlens.operators.profiling import union_all
from orderlens.plans.sqlparts import ORDERS_TS
from orderlens.sources import Tables


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per core table: exact copies against distinct rows that share a key."""
    t = Tables(spark, data_dir)
    return union_all(duplicate_audit_op(t.get(n), model.KEYS[n], n) for n in model.CORE_TABLES)


def _dup_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows,
  CAST(sum(c) - sum(r) AS BIGINT) AS exact_duplicate_rows,
  CAST(sum(r) - count(*) AS BIGINT) AS same_key_extra_rows
FROM (SELECT {key}, count(*) AS r, sum(c) AS c
      FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL) GROUP BY {key})"""


DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(
    _dup_sql(n, ", ".join(model.KEYS[n])) for n in model.CORE_TABLES)


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines without exact copies; every true multi-line order kept."""
    return drop_exact_duplicates_op(Tables(spark, data_dir).lines)


DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM order_lines"

DIMENSION_KEYS = {
    model.PRODUCTS: "product_id",
    model.SELLERS: "seller_id",
    model.CATEGORIES: "product_category_name",
    model.GEOLOCATION: "geolocation_zip_code_prefix",
}


def dimension_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical keys of the product, seller, category and geolocation tables."""
    t = Tables(spark, data_dir)
    return union_all(dimension_key_profile(t.get(n), k, f"{n}.{k}")
                     for n, k in DIMENSION_KEYS.items())


DIMENSION_KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}.{k}' AS name, count(*) AS total_rows, count(DISTINCT {k}) AS unique_keys, "
    f"count(*) - count(DISTINCT {k}) AS duplicate_rows FROM {n}"
    for n, k in DIMENSION_KEYS.items())


def relationship_label(parent: str, key: str, child: str) -> str:
    return f"{parent}.{key} -> {child}"


def orphans_per_relationship(t: Tables) -> DataFrame:
    """The orphan figures of all seven relationships; a parent is read once for all its child tables."""
    children: dict[tuple[str, str], dict[str, DataFrame]] = {}
    for p, k, c in model.RELATIONSHIPS:
        children.setdefault((p, k), {})[relationship_label(p, k, c)] = t.get(c)
    return union_all(orphan_counts(t.get(p), k, found) for (p, k), found in children.items())


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose parent key is missing, for all seven relationships."""
    return orphans_per_relationship(Tables(spark, data_dir))


ORPHAN_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{relationship_label(p, k, c)}' AS relationship, count(*) AS child_rows,
  count(*) FILTER (WHERE c.{k} IS NULL) AS null_key_rows,
  count(*) FILTER (WHERE c.{k} IS NOT NULL AND c.{k} NOT IN
                   (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)) AS orphan_rows
FROM {c} c""" for p, k, c in model.RELATIONSHIPS)


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status values with their order counts and the span of purchase dates."""
    orders = with_parsed_dates(Tables(spark, data_dir).orders,
                               {"purchase": model.DATE_COLUMNS["purchase"]})
    return (orders.groupBy(trimmed("order_status").alias("order_status"))
                  .agg(F.count(F.lit(1)).alias("order_cnt"),
                       F.min("purchase_ts").alias("first_purchase"),
                       F.max("purchase_ts").alias("last_purchase"))
                  .orderBy(F.col("order_cnt").desc(), F.col("order_status").asc_nulls_last()))


ORDER_DATE_RANGE_SQL = f"""
WITH {ORDERS_TS}
SELECT trim(order_status, ' ') AS order_status, count(*) AS order_cnt,
       min(purchase_ts) AS first_purchase, max(purchase_ts) AS last_purchase
FROM o GROUP BY 1 ORDER BY order_cnt DESC, order_status NULLS LAST
"""


def join_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a naive join of orders to lines, payments and reviews would produce."""
    t = Tables(spark, data_dir)
    return join_inflation_op(t.orders, {"l": t.lines, "p": t.payments, "r": t.reviews},
                             "order_id")


JOIN_INFLATION_SQL = """
WITH l AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id),
p AS (SELECT order_id, count(*) AS n FROM order_payments GROUP BY order_id),
r AS (SELECT order_id, count(*) AS n FROM order_reviews GROUP BY order_id),
x AS (SELECT greatest(coalesce(l.n, 0), 1) * greatest(coalesce(p.n, 0), 1)
             * greatest(coalesce(r.n, 0), 1) AS product
      FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id
      LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN r ON o.order_id = r.order_id)
SELECT count(*) AS order_cnt, CAST(coalesce(sum(product), 0) AS BIGINT) AS joined_rows,
       count(*) FILTER (WHERE product > 1) AS inflated_orders FROM x
"""


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people with two or more buyer records (one record per order)."""
    per_person = (Tables(spark, data_dir).buyers
                  .where(F.col("customer_unique_id").isNotNull())
                  .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_person.agg(F.count(F.lit(1)).alias("customer_cnt"),
                           F.count_if(F.col("n") >= 2).alias("repeat_cnt"),
                           F.max("n").alias("max_orders"))
                      .select("customer_cnt", "repeat_cnt",
                              F.round(F.try_divide(F.col("repeat_cnt").cast("double"),
                                                   F.col("customer_cnt").cast("double")), 6)
                               .alias("repeat_rate"),
                              "max_orders"))


REPEAT_PURCHASE_RATE_SQL = """
WITH n AS (SELECT customer_unique_id, count(*) AS n FROM buyers
           WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS customer_cnt, count(*) FILTER (WHERE n >= 2) AS repeat_cnt,
       round(CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / nullif(count(*), 0), 6)
         AS repeat_rate,
       max(n) AS max_orders FROM n
"""


def zip_positions(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: ``zip_prefix``, ``point_cnt``, mean ``lat`` and ``lng``."""
    return (geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
                       .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
                       .agg(F.count(F.lit(1)).alias("point_cnt"),
                            F.avg("geolocation_lat").alias("lat"),
                            F.avg("geolocation_lng").alias("lng")))


def geolocation_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zip prefix with its point count and mean position, safe to join."""
    return zip_positions(Tables(spark, data_dir).geolocation)


GEOLOCATION_BY_ZIP_SQL = """
SELECT geolocation_zip_code_prefix AS zip_prefix, count(*) AS point_cnt,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
"""
