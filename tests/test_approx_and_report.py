"""Sketch-based aggregates stay within their error bounds of the exact answer,
and the stored validation report repeats the figures of the single checks."""

from __future__ import annotations

import bisect
import math

import pytest

from orderlens.catalog import REFERENCE_SQL
from orderlens.plans import approx, quality
from orderlens.plans.validation import MISSING_COLUMNS
from tests.helpers import duckdb_over

PARSE = "strptime(nullif(trim({c}, ' '), ''), '%Y-%m-%d %H:%M:%S')"

EXACT_MONTHLY_BUYERS = f"""
WITH o AS (
  SELECT order_id, customer_id, {PARSE.format(c="order_purchase_timestamp")} AS purchase_ts
  FROM shop_orders),
b AS (
  SELECT customer_id, max(customer_unique_id) AS customer_unique_id
  FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS order_cnt,
       count(DISTINCT customer_unique_id) AS exact_customers
FROM o JOIN b USING (customer_id)
WHERE purchase_ts IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY 1
"""

TOTAL_DAYS = f"""
SELECT CAST(date_trunc('month', o.purchase_ts) AS DATE) AS month,
       (epoch(o.delivered_ts) - epoch(o.purchase_ts)) / 86400.0 AS total_days
FROM (SELECT order_id,
             {PARSE.format(c="order_purchase_timestamp")} AS purchase_ts,
             {PARSE.format(c="order_delivered_customer_date")} AS delivered_ts
      FROM shop_orders) o
JOIN ({REFERENCE_SQL["order_quality_flags"]}) f USING (order_id)
WHERE f.ok_total
"""


def _rank_ok(sorted_values, v, q, tol):
    """True when some rank that ``v`` takes lies within ``tol * n`` of ceil(q * n)."""
    n = len(sorted_values)
    first = bisect.bisect_left(sorted_values, v) + 1
    last = bisect.bisect_right(sorted_values, v)
    if first > last:
        return False
    want = math.ceil(q * n)
    slack = tol * n
    return first <= want + slack and last >= want - slack


def _as_date(v):
    """DuckDB hands DATE columns to pandas as timestamps; Spark as dates."""
    return v.date() if hasattr(v, "date") and callable(v.date) else v


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_monthly_buyers_within_six_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = duckdb_over(data_dir).execute(EXACT_MONTHLY_BUYERS).df()
    exact = exact.set_index(exact.month.map(_as_date))
    got = approx.approx_monthly_buyers(spark, data_dir).toPandas()
    got = got.set_index(got.month.map(_as_date))
    assert sorted(got.index) == sorted(exact.index)
    for month, row in got.iterrows():
        want = exact.loc[month]
        assert row.order_cnt == want.order_cnt
        assert abs(row.approx_customers - want.exact_customers) <= 0.06 * want.exact_customers


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_delivery_quantiles_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    days = duckdb_over(data_dir).execute(TOTAL_DAYS).df()
    by_month = {_as_date(m): sorted(g.total_days.tolist()) for m, g in days.groupby("month")}
    got = approx.approx_delivery_quantiles(spark, data_dir).toPandas()
    assert sorted(_as_date(m) for m in got.month) == sorted(by_month)
    for row in got.itertuples():
        values = by_month[_as_date(row.month)]
        assert row.order_cnt == len(values)
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            assert _rank_ok(values, v, q, 0.01), (row.month, q, v)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_rfm_cutpoints_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    people = duckdb_over(data_dir).execute(REFERENCE_SQL["rfm_segments"]).df()
    measures = {"recency": "recency_days", "frequency": "frequency", "monetary": "monetary"}
    got = approx.approx_rfm_cutpoints(spark, data_dir).toPandas().set_index("measure")
    assert sorted(got.index) == sorted(measures)
    for measure, col in measures.items():
        values = sorted(float(x) for x in people[col])
        for q, name in zip((0.2, 0.4, 0.6, 0.8), ("cut_20", "cut_40", "cut_60", "cut_80")):
            assert _rank_ok(values, float(got.loc[measure, name]), q, 0.005), (measure, name)


def test_rank_check_accepts_ties_and_rejects_far_values():
    values = [1.0, 2.0, 2.0, 2.0, 3.0, 10.0]
    assert _rank_ok(values, 2.0, 0.5, 0.0)
    assert not _rank_ok(values, 10.0, 0.5, 0.0)
    assert not _rank_ok(values, 2.5, 0.5, 0.5)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_validation_report_repeats_the_single_checks(spark, request, data):
    data_dir = request.getfixturevalue(data)
    con = duckdb_over(data_dir)
    report = quality.validation_report(spark, data_dir).toPandas()
    assert not report.duplicated(["check", "subject"]).any()
    got = {(r.check, r.subject): r.value for r in report.itertuples()}

    want = {}
    for r in con.execute(REFERENCE_SQL["table_row_counts"]).df().itertuples():
        want[("row_count", r[1])] = r[2]
    keys = con.execute(REFERENCE_SQL["key_uniqueness"]).df()
    for r in keys.itertuples():
        want[("duplicate_keys", r[1])] = r.duplicate_rows
    missing = con.execute(REFERENCE_SQL["missing_profile"]).df()
    for col, source in MISSING_COLUMNS.items():
        want[("missing", source)] = missing[col].iloc[0]
    reversals = con.execute(REFERENCE_SQL["stage_reversals"]).df()
    for col in reversals.columns:
        want[("reversal", col)] = reversals[col].iloc[0]
    for r in con.execute(REFERENCE_SQL["orphan_records"]).df().itertuples():
        want[("orphans", r.relationship)] = r.orphan_rows

    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == v, k


def test_report_run_is_marked_failed_when_order_keys_repeat(spark, tmp_path):
    figures = spark.createDataFrame(
        [("row_count", "shop_orders", 3), ("duplicate_keys", "shop_orders.order_id", 1)],
        "check string, subject string, value bigint")
    target = str(tmp_path / "report")
    quality.write_validation_report(figures, target, "run-a")
    clean = figures.where("check = 'row_count'")
    quality.write_validation_report(clean, target, "run-b")
    stored = spark.read.parquet(target).toPandas()
    status = stored.groupby("run_id").run_status.unique()
    assert list(status["run-a"]) == ["failed"]
    assert list(status["run-b"]) == ["ok"]
    assert stored.run_at.notna().all()
