"""The order history gives the same periods however the log is cut into loads, and says what held when."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import model
from orderlens.plans import order_history as history
from orderlens.session import run_dir
from orderlens.sources.published import published_versions


def log_of(spark, *rows):
    return spark.createDataFrame(rows, model.SCHEMAS[model.STATUS_LOG])


def rows_of(spark, root):
    return sorted((tuple(r) for r in history.read_order_history(spark, root).collect()), key=str)


# Changes made up for the tests.
LOG = [(1, "a", " Created", "2017-05-20 00:00:00", "2017-05-01 10:00:00"), (2, "a", "approved", "2017-05-20 00:00:00", "2017-05-01 11:00:00"),
       (3, "a", "APPROVED ", "2017-05-20 00:00:00", "2017-05-02 11:00:00"), (4, "a", "approved", " ", "2017-05-03 11:00:00"),
       (5, "a", "shipped", None, "2017-06-01 00:00:00"), (6, "a", "delivered", None, "2017-06-01 00:00:00"), (7, "b", "created", None, "2017-06-02 00:00:00")]


def at(text):
    return dt.datetime.fromisoformat(text)


def test_periods_join_equal_changes_and_take_the_last_of_a_second(spark):
    root = run_dir(spark, "test_history")
    history.add_status_load(log_of(spark, *LOG), root)
    day = dt.date(2017, 5, 20)
    assert rows_of(spark, root) == sorted([
        ("a", at("2017-05-01 10:00"), at("2017-05-01 11:00"), "created", day), ("a", at("2017-05-01 11:00"), at("2017-05-03 11:00"), "approved", day),
        ("a", at("2017-05-03 11:00"), at("2017-06-01"), "approved", None), ("a", at("2017-06-01"), None, "delivered", None),
        ("b", at("2017-06-02"), None, "created", None)], key=str)
    states = history.orders_as_of(history.read_order_history(spark, root), "2017-05-02 00:00:00").collect()
    assert [(r.order_id, r.order_status) for r in states] == [("a", "approved")]


@pytest.mark.parametrize("loads", [[[6, 4, 2, 0], [5, 3, 1]], [[6], [5, 4], [0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 5, 6]], [[], [1, 2, 3, 4, 5, 6], [0]]])
def test_loads_in_any_order_or_twice_give_the_same_periods(spark, loads):
    whole, parts = run_dir(spark, "test_history"), run_dir(spark, "test_history")
    history.add_status_load(log_of(spark, *LOG), whole)
    for load in loads:
        history.add_status_load(log_of(spark, *[LOG[i] for i in load]), parts)
    assert rows_of(spark, parts) == rows_of(spark, whole)


def test_a_load_leaves_months_alone_that_it_does_not_touch(spark):
    root = run_dir(spark, "test_history")
    history.add_status_load(log_of(spark, *LOG), root)
    before = published_versions(spark, root)
    history.add_status_load(log_of(spark, (8, "b", "approved", None, "2017-07-01 00:00:00")), root)
    after = published_versions(spark, root)
    assert {name for name in after if after[name] != before.get(name)} == {"order_history/2017-06-01", "order_changes/2017-06-01"}
    # An earlier first change moves the order, and leaves its old month empty.
    history.add_status_load(log_of(spark, (9, "b", "created", None, "2017-05-30 00:00:00")), root)
    assert published_versions(spark, root)["order_history/2017-06-01"] == ""
    assert [r[1] for r in rows_of(spark, root) if r[0] == "b"] == [at("2017-05-30"), at("2017-07-01")]


def test_one_order_may_hold_most_changes(spark):
    n = 40_000
    changes = spark.range(n).select("id", F.lit("hot").alias("order_id"), F.when(F.col("id") % 4 < 2, "shipped").otherwise("processing").alias("s"),
                                    F.lit(None).cast("string").alias("p"), F.expr("date_format(timestamp_seconds(1500000000 + id), 'yyyy-MM-dd HH:mm:ss')"))
    root = run_dir(spark, "test_history")
    history.add_status_load(changes.toDF(*model.SCHEMAS[model.STATUS_LOG].fieldNames()), root)
    kept = history.read_order_history(spark, root)
    assert kept.count() == n // 2 and kept.where("valid_to IS NULL").count() == 1


def test_crowded_orders_get_the_same_periods(spark, monkeypatch):
    plain, crowded = run_dir(spark, "test_history"), run_dir(spark, "test_history")
    history.add_status_load(log_of(spark, *LOG), plain)
    monkeypatch.setattr(history, "CROWDED", 3)
    for load in (LOG[:4], LOG[2:]):
        history.add_status_load(log_of(spark, *load), crowded)
    assert rows_of(spark, crowded) == rows_of(spark, plain)


def test_a_load_shuffles_its_changes_once_to_find_periods(spark, capsys):
    history.with_periods(history.cleaned_changes(log_of(spark, *LOG))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
