"""Answers that must not depend on settings, replays or tables being full."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import model
from orderlens.operators.ranking import running_position
from orderlens.plans import integrity, marts, operations, products, quality, sellers
from orderlens.session import run_dir
from orderlens.sources import Tables
from orderlens.streaming import reviews


def tables_with(spark, source, **changed):
    """A folder with the tables of ``source``, some of them replaced."""
    folder = run_dir(spark, "test_tables")
    for name in model.SCHEMAS:
        table = changed.get(name, lambda df: df)(spark.read.parquet(f"{source}/{name}.parquet"))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_running_position_keeps_all_rows_without_exchange_reuse(spark):
    # More rows per partition than the range sampler looks at.
    rows = spark.range(400_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        placed = running_position(rows, ["g"], ["v"], partitions=16)
        got = placed.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("_pos").alias("places"),
                                      F.max("_pos").alias("last"), F.max("_group_total").alias("total")).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert sum(r.n for r in got) == 400_000
    assert all(r.n == r.places == r.last + 1 == r.total for r in got)


def test_order_mart_of_no_orders_is_empty(spark, sf0001):
    folder = tables_with(spark, sf0001, shop_orders=lambda df: df.limit(0))
    mart = marts.order_mart(spark, folder)
    assert mart.count() == 0
    assert mart.dtypes == marts.order_mart(spark, sf0001).dtypes


def test_delivered_orders_without_purchase_date_sell_products(spark, sf0001):
    undated = tables_with(spark, sf0001, shop_orders=lambda df: df.withColumn("order_purchase_timestamp", F.lit(" ")))
    want = products.top_products_by_category(spark, sf0001).collect()
    assert want and products.top_products_by_category(spark, undated).collect() == want


def test_scorecard_money_keeps_its_type(spark, sf0001):
    types = dict(sellers.seller_scorecard(spark, sf0001).dtypes)
    assert types["revenue"] == types["freight"] == "decimal(28,2)"


def test_replayed_review_batches_change_nothing(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/{model.REVIEWS}.parquet")
    once, often = run_dir(spark, "test_reviews"), run_dir(spark, "test_reviews")
    reviews.append_arrivals(table, once, 0)
    reviews.merge_arrivals(spark, once)
    reviews.append_arrivals(table.where("review_score < 3"), often, 0)
    reviews.merge_arrivals(spark, often)
    for epoch, batch in ((1, table), (1, table), (2, table.where("review_score >= 3"))):
        reviews.append_arrivals(batch, often, epoch)
    reviews.merge_arrivals(spark, often)
    reviews.merge_arrivals(spark, often)
    first, second = (sorted(map(str, reviews.read_reviews(spark, t).collect())) for t in (once, often))
    assert first == second and len(first) == table.select("review_id", "order_id").distinct().count()


def test_complaint_terms_ignore_case_accents_and_marks(spark, sf0001):
    # Reviews made up for this test.
    rows = [("a", 1, "NÃO", "não chegou!\n😀 chegou_2"), ("a", 1, "NÃO", "não chegou!\n😀 chegou_2"), ("b", 2, None, "nao"),
            ("c", 5, "bom", None), ("d", 4, None, None), ("e", 5, " ", "123")]
    made_up = spark.createDataFrame(rows, "review_id string, review_score int, review_comment_title string, review_comment_message string")
    whole = lambda df: made_up.select(*[F.col(c) if c in made_up.columns else F.lit(None).cast(t).alias(c) for c, t in df.dtypes])
    got = operations.complaint_terms(spark, tables_with(spark, sf0001, **{model.REVIEWS: whole})).collect()
    assert {r.word: (r.low_cnt, r.other_cnt) for r in got} == {"nao": (2, 0), "chegou": (1, 0), "bom": (0, 1)}
    assert next(r.log_ratio for r in got if r.word == "nao") == pytest.approx(math.log((2.5 / 3) / (0.5 / 2)))


def test_each_parent_table_is_read_once_for_all_its_children(spark, sf0001):
    plan = integrity.orphan_records(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len({p for p, _, _ in model.RELATIONSHIPS}) + len(model.RELATIONSHIPS)


def test_copies_are_quarantined_with_the_reason_of_their_place(spark, sf0001):
    # Made-up payments: three copies each of a clean row, an orphan and a row without an order.
    t = Tables(spark, sf0001)
    known = t.orders.first()["order_id"]
    payments = spark.createDataFrame([(o, 1, "boleto", 1, Decimal(5)) for o in (known, "nowhere", None) for _ in range(3)],
                                     model.SCHEMAS[model.PAYMENTS])
    frames = {model.ORDERS: t.orders, model.PAYMENTS: payments, model.LINES: t.lines.limit(0), model.REVIEWS: t.reviews.limit(0)}
    out = run_dir(spark, "test_quarantine")
    counts = {(r.table_name, r.reason): r.row_cnt for r in quality.quarantine_tables(spark, Tables(spark, frames=frames), out).collect()}
    assert counts == {(model.PAYMENTS, "clean"): 1, (model.PAYMENTS, "exact_duplicate"): 4,
                      (model.PAYMENTS, "orphan_order"): 1, (model.PAYMENTS, "null_key"): 3}
    rejected = spark.read.parquet(f"{out}/{model.PAYMENTS}/quarantine")
    assert rejected.columns == [*payments.columns, "reason"]
    assert sorted((r.order_id or "", r.reason) for r in rejected.collect()) == sorted(
        [("", "null_key")] * 3 + [(known, "exact_duplicate")] * 2 + [("nowhere", "exact_duplicate")] * 2 + [("nowhere", "orphan_order")])
