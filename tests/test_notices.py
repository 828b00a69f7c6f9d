"""Notices from streams whose rows come late, twice or in any order."""

import datetime as dt

from orderlens import model
from orderlens.session import run_dir
from orderlens.streaming import notices as n


def add(spark, folder, table, rows):
    spark.createDataFrame(rows, model.SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def order_ids(df):
    return sorted(r.order_id for r in df.collect())


def test_a_late_row_withdraws_an_alert_and_none_comes_twice(spark):
    root = run_dir(spark, "test_stuck")
    log = f"{root}/in"
    add(spark, log, model.STATUS_LOG, [
        (1, "a", "Approved ", None, "2020-01-01 00:00:00"), (1, "a", "Approved ", None, "2020-01-01 00:00:00"),
        (2, "b", "approved", None, "2020-01-01 00:00:00"), (3, "c", "shipped", None, "2020-01-01 00:00:00"),
        (4, "d", "delivered", None, "2020-01-20 00:00:00")])
    n.update_stuck_orders(spark, log, root)
    assert order_ids(n.notices(spark, n.STUCK, root)) == ["a", "b"]
    # The change of b comes late; a repeated status doesn't end a stay; c is stuck by now.
    add(spark, log, model.STATUS_LOG, [
        (5, "b", "delivered", None, "2020-01-08 00:00:00"), (6, "a", "approved", None, "2020-01-05 00:00:00"),
        (7, "d", "delivered", None, "2020-02-01 00:00:00")])
    n.update_stuck_orders(spark, log, root)
    assert order_ids(n.notices(spark, n.STUCK, root)) == ["a", "c"]
    assert order_ids(n.notices(spark, n.STUCK, root, after_run=1)) == ["c"]
    n.update_stuck_orders(spark, log, root)
    assert order_ids(n.notices(spark, n.STUCK, root)) == ["a", "c"]
    assert order_ids(n.notices(spark, n.STUCK, root, after_run=2)) == []


def delivered(order_id, day):
    return (order_id, f"buyer of {order_id}", " delivered", "2020-01-01 00:00:00", None, None, f"{day} 12:00:00", None)


def answered(order_id, time):
    return (f"review of {order_id}", order_id, 5, None, None, "2020-01-01 00:00:00", time)


def test_reminders_whichever_stream_is_ahead(spark):
    root = run_dir(spark, "test_unreviewed")
    orders, reviews = f"{root}/orders", f"{root}/reviews"
    add(spark, orders, model.ORDERS, [delivered("a", "2020-01-01"), delivered("b", "2020-01-01"), delivered("late", "2020-01-20")])
    add(spark, reviews, model.REVIEWS, [answered("b", "2020-01-15 12:00:00"), answered("c", "2020-01-02 00:00:00")])
    n.update_unreviewed(spark, orders, reviews, root)
    first, = n.notices(spark, n.UNREVIEWED, root).collect()
    assert (first.order_id, first.due_at) == ("a", dt.datetime(2020, 1, 15, 12))
    # The delivery of c follows its review; d's review is a second too late.
    add(spark, orders, model.ORDERS, [delivered("c", "2020-01-01"), delivered("d", "2020-01-02")])
    add(spark, reviews, model.REVIEWS, [answered("d", "2020-01-16 12:00:01"), answered("b", "2020-01-15 12:00:00")])
    n.update_unreviewed(spark, orders, reviews, root)
    assert order_ids(n.notices(spark, n.UNREVIEWED, root)) == ["a", "d"]
    assert order_ids(n.notices(spark, n.UNREVIEWED, root, after_run=1)) == ["d"]
