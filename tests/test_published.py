"""Published tables: one known place, replaced whole and together, untouched by runs that fail."""

import pytest
from pyspark.sql import functions as F

from orderlens.plans import marts, refresh
from orderlens.session import run_dir
from orderlens.sources import Tables
from orderlens.sources.published import publish, published_root, published_versions, read_published, write_and_publish

READ_BY_ANALYSTS = ("order_lines", "order_payments", "order_reviews", "order_mart", "customer_mart", "dashboard_cube")


def contents(spark, root):
    return {name: sorted(map(str, read_published(spark, name, root).collect())) for name in READ_BY_ANALYSTS}


def without(t, share, **changed):
    """The tables with some orders missing, or with others in their place."""
    return Tables(t.spark, frames={**{n: t.get(n) for n in ("buyers", "order_lines", "order_payments", "order_reviews",
                                                            "products", "sellers", "category_names")},
                                   "shop_orders": changed.get("orders", t.orders.where(F.pmod(F.xxhash64("order_id"), F.lit(10)) >= share))})


def test_a_second_build_is_found_at_the_same_place(spark, sf0001, odd):
    marts.order_mart(spark, sf0001)
    second = marts.order_mart(spark, odd)
    found = read_published(spark, "order_mart", published_root(spark), second.schema).select(*second.columns)
    assert found.count() == second.count() and found.exceptAll(second).isEmpty()


def test_readers_see_all_tables_of_one_run(spark, sf0001):
    root, t = run_dir(spark, "test_published"), Tables(spark, sf0001)
    first = refresh.refresh_tables(t, root)
    assert {r.table_name for r in first.collect()} == set(READ_BY_ANALYSTS)
    before, versions = contents(spark, root), published_versions(spark, root)

    twice = without(t, 0, orders=t.orders.unionByName(t.orders.limit(1)))
    with pytest.raises(ValueError, match="repeats"):
        refresh.refresh_tables(twice, root)
    assert published_versions(spark, root) == versions

    refresh.refresh_tables(t, root)
    assert contents(spark, root) == before
    assert not set(published_versions(spark, root).values()) & set(versions.values())

    refresh.refresh_tables(without(t, 5), root)
    after = contents(spark, root)
    assert all(after[name] != before[name] for name in READ_BY_ANALYSTS)


def test_quarantined_rows_are_published_with_their_reason(spark, sf0001):
    root, t = run_dir(spark, "test_published"), Tables(spark, sf0001)
    counts = {r.table_name: r for r in refresh.refresh_tables(t, root).collect()}
    rejected = read_published(spark, refresh.quarantine_name("order_lines"), root)
    assert "reason" in rejected.columns and rejected.count() == counts["order_lines"].rejected_cnt > 0
    assert counts["order_lines"].row_cnt + counts["order_lines"].rejected_cnt == t.lines.count()


def test_tables_that_were_never_published_are_named(spark):
    root = run_dir(spark, "test_published")
    with pytest.raises(FileNotFoundError, match="prices"):
        read_published(spark, "prices", root)
    write_and_publish(spark.range(3), "prices", root)
    publish(spark, root, {})
    assert read_published(spark, "prices", root).count() == 3
