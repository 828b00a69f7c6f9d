"""The nightly run: from a fresh load of raw tables to the checked tables that analysts read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.marts import CUSTOMER_MART_SQL, build_customer_mart, store_order_mart
from orderlens.plans.operations import DASHBOARD_CUBE_SQL, build_dashboard_cube
from orderlens.plans.quality import (CHILD_TABLES, QUARANTINE_BAD_ROWS_SQL, quarantine_tables, report_path,
                                     validation_figures, write_validation_report)
from orderlens.sources import Tables
from orderlens.sources.published import new_version, publish, published_root


def quarantine_name(table: str) -> str:
    """The published table with the rejected rows of a raw table and their reason."""
    return f"{table}_quarantine"


def refresh_tables(t: Tables, root: str) -> DataFrame:
    """Check a load, build all tables from it and publish them at once.

    One row per table that analysts read: ``table_name``, ``row_cnt`` and
    ``rejected_cnt``. The figures of the checks are stored first, so that a load
    that is turned away can be looked into. A run that fails at any point, as it
    does when an order_id repeats, leaves readers the tables of the last run.
    """
    spark = t.spark
    write_validation_report(validation_figures(t), report_path(spark), uuid.uuid4().hex)
    mart_path, mart = store_order_mart(t, root)
    versions = {"order_mart": mart_path}
    for name, table in (("customer_mart", build_customer_mart(mart)), ("dashboard_cube", build_dashboard_cube(t))):
        versions[name] = new_version(root, name)
        table.write.parquet(versions[name])
    marts = [(name, spark.read.parquet(path).count(), 0) for name, path in versions.items()]

    checked = new_version(root, "checked_rows")
    by_table = (quarantine_tables(spark, t, checked).groupBy("table_name")
                .agg(F.sum(F.when(F.col("reason") == "clean", F.col("row_cnt"))).alias("clean"), F.sum("row_cnt").alias("all")))
    counts = {r["table_name"]: (r["clean"] or 0, r["all"]) for r in by_table.collect()}
    for name in CHILD_TABLES:
        versions[name] = f"{checked}/{name}/clean"
        versions[quarantine_name(name)] = f"{checked}/{name}/quarantine"
    publish(spark, root, versions)
    clean = [(name, n, total - n) for name in CHILD_TABLES for n, total in [counts.get(name, (0, 0))]]
    return spark.createDataFrame(clean + marts, "table_name string, row_cnt long, rejected_cnt long")


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the published tables from the load in ``data_dir``; says what was stored and rejected."""
    return refresh_tables(Tables(spark, data_dir), published_root(spark))


NIGHTLY_REFRESH_SQL = f"""
WITH q AS ({QUARANTINE_BAD_ROWS_SQL}),
t AS (SELECT unnest(['order_lines', 'order_payments', 'order_reviews']) AS table_name)
SELECT table_name, CAST(coalesce(sum(row_cnt) FILTER (WHERE reason = 'clean'), 0) AS BIGINT) AS row_cnt,
       CAST(coalesce(sum(row_cnt) FILTER (WHERE reason <> 'clean'), 0) AS BIGINT) AS rejected_cnt
FROM t LEFT JOIN q USING (table_name) GROUP BY 1
UNION ALL SELECT 'order_mart', count(*), 0 FROM shop_orders
UNION ALL SELECT 'customer_mart', count(*), 0 FROM ({CUSTOMER_MART_SQL})
UNION ALL SELECT 'dashboard_cube', count(*), 0 FROM ({DASHBOARD_CUBE_SQL})
"""
