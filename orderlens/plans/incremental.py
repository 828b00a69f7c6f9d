"""Incremental upkeep of the order mart as later batches of raw rows arrive.

A store keeps every raw batch (``raw/<table>/batch=<n>``) and one mart
version per batch (``mart/v=<n>``). Merging batch n rebuilds only the orders
the batch touches (its orders, the orders its child rows belong to, and the
orders of buyer records it adds) from all raw rows of those orders, and
upserts them into mart version n - 1 to give version n. A re-sent order is
represented by its copy from the latest batch. Re-applying a batch rewrites
the same raw partition and the same mart version, so the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import model
from orderlens.plans.marts import build_order_mart
from orderlens.session import path_exists, stored
from orderlens.sources import Tables

MERGED_COLUMNS = ("order_id", "customer_unique_id", "order_status", "purchase_ts",
                  "delivered_ts", "item_cnt", "item_value", "payment_cnt", "payment_value",
                  "review_cnt", "review_score")
RAW_TABLES = model.CORE_TABLES


def _raw_path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/raw/{table}"


def _mart_path(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/mart/v={batch_id}"


def write_raw_batch(batch: Tables, store: str, batch_id: int) -> None:
    """Store one raw batch; writing the same batch again replaces it."""
    for table in RAW_TABLES:
        (batch.get(table).select(*model.SCHEMAS[table].fieldNames())
              .withColumn("batch", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch").parquet(_raw_path(store, table)))


def _raw_rows(spark: SparkSession, store: str, table: str, upto: int) -> DataFrame:
    return spark.read.parquet(_raw_path(store, table)).where(F.col("batch") <= upto)


def _latest(rows: DataFrame, table: str) -> DataFrame:
    """Each key of an orders or buyers table reduced to its copy from the latest batch."""
    cols = model.SCHEMAS[table].fieldNames()
    latest = F.max_by(F.struct(*cols), F.struct("batch", *cols))
    return rows.groupBy(model.KEYS[table][0]).agg(latest.alias("_r")).select("_r.*")


def current_raw(spark: SparkSession, store: str, upto: int, order_ids: DataFrame | None = None) -> Tables:
    """Raw rows of batches up to ``upto``, orders and buyers in their latest copy.

    With ``order_ids`` only the rows of these orders and of their buyers, picked
    before any copy is compared, so the rest of the history isn't shuffled.
    """
    def rows(table: str) -> DataFrame:
        found = _raw_rows(spark, store, table, upto)
        return found if order_ids is None else found.join(order_ids, "order_id", "left_semi")

    orders = _latest(rows(model.ORDERS), model.ORDERS)
    buyers = _raw_rows(spark, store, model.BUYERS, upto)
    if order_ids is not None:
        buyers = buyers.join(orders.select("customer_id"), "customer_id", "left_semi")
    frames = {model.ORDERS: orders, model.BUYERS: _latest(buyers, model.BUYERS)}
    for table in RAW_TABLES:
        if table not in frames:
            frames[table] = rows(table).select(*model.SCHEMAS[table].fieldNames())
    return Tables(spark, frames=frames)


def touched_orders(batch: Tables, order_rows: DataFrame) -> DataFrame:
    """Order ids whose mart row the batch can change.

    ``order_rows`` holds every stored copy of every order: an order counts if
    any copy names a buyer of the batch.
    """
    ids = batch.orders.select("order_id")
    for child in (batch.lines, batch.payments, batch.reviews):
        ids = ids.unionByName(child.select("order_id"))
    by_buyer = order_rows.join(batch.buyers.select("customer_id"), "customer_id",
                               "left_semi").select("order_id")
    return ids.unionByName(by_buyer).where(F.col("order_id").isNotNull()).distinct()


def start_mart_store(spark: SparkSession, first: Tables, store: str) -> DataFrame:
    """Create a store from the first batch: raw rows and mart version 1."""
    write_raw_batch(first, store, 1)
    raw = current_raw(spark, store, 1)
    build_order_mart(raw).write.mode("overwrite").parquet(_mart_path(store, 1))
    return spark.read.parquet(_mart_path(store, 1))


def merge_batch(spark: SparkSession, batch: Tables, store: str, batch_id: int) -> DataFrame:
    """Merge raw batch ``batch_id`` (> 1) into the mart; return the new version."""
    previous = _mart_path(store, batch_id - 1)
    if not path_exists(spark, previous):
        raise FileNotFoundError(f"mart version {batch_id - 1} is missing from {store}")
    write_raw_batch(batch, store, batch_id)
    touched = stored(touched_orders(batch, _raw_rows(spark, store, model.ORDERS, batch_id)), "touched_orders")
    kept = spark.read.parquet(previous).join(touched, "order_id", "left_anti")
    merged = kept.unionByName(build_order_mart(current_raw(spark, store, batch_id, touched)))
    merged.write.mode("overwrite").parquet(_mart_path(store, batch_id))
    return spark.read.parquet(_mart_path(store, batch_id))


def merged_view(mart: DataFrame) -> DataFrame:
    return mart.select(*MERGED_COLUMNS)
