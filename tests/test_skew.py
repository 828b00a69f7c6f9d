"""Jobs stay exact when one key holds a third of the rows.

The tables are the smallest scale with two keys made hot on purpose (made up
for the test): a third of the buyer records point at one person, and a third
of the order lines at one order.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from orderlens import model
from orderlens.catalog import JOBS, REFERENCE_SQL
from orderlens.sources.tables import read_table, table_path
from tests.helpers import assert_same_rows, rows_of_duckdb, rows_of_spark

SKEW_JOBS = ["order_mart", "customer_mart", "repurchase_intervals", "cohort_retention",
             "rfm_segments", "items_per_order", "join_inflation", "seller_scorecard",
             "category_repeat_rate", "seller_review_trend", "top_products_by_category",
             "reversal_gap_distribution"]


def _third(*cols):
    return F.pmod(F.xxhash64(*cols), F.lit(3)) == 0


def _duckdb_over_folders(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB views over tables that Spark wrote as folders of part files."""
    con = duckdb.connect()
    for name in model.SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{table_path(data_dir, name)}/*.parquet')")
    return con


@pytest.fixture(scope="module")
def skewed_dir(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    tables = {name: read_table(spark, sf0001, name) for name in model.SCHEMAS}
    hot_order = tables[model.ORDERS].agg(F.min("order_id")).first()[0]
    tables[model.BUYERS] = tables[model.BUYERS].withColumn(
        "customer_unique_id",
        F.when(_third("customer_id"), F.lit("hot-person")).otherwise(F.col("customer_unique_id")))
    tables[model.LINES] = tables[model.LINES].withColumn(
        "order_id",
        F.when(_third("order_id", "order_item_id"), F.lit(hot_order)).otherwise(F.col("order_id")))
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(out, name))
    return out


def test_the_keys_are_hot(spark, skewed_dir):
    buyers = read_table(spark, skewed_dir, model.BUYERS)
    lines = read_table(spark, skewed_dir, model.LINES)
    top_person = buyers.groupBy("customer_unique_id").count().agg(F.max("count")).first()[0]
    top_order = lines.groupBy("order_id").count().agg(F.max("count")).first()[0]
    assert top_person * 4 > buyers.count()
    assert top_order * 4 > lines.count()


@pytest.mark.parametrize("name", SKEW_JOBS)
def test_matches_reference_sql_under_skew(spark, skewed_dir, name):
    got = rows_of_spark(JOBS[name](spark, skewed_dir))
    want = rows_of_duckdb(_duckdb_over_folders(skewed_dir), REFERENCE_SQL[name])
    assert_same_rows(got, want, ordered=name == "items_per_order")
