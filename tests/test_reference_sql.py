"""Every job with an exact answer matches its reference SQL run in DuckDB."""

import pytest

from orderlens.catalog import JOBS, REFERENCE_SQL
from tests.helpers import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

# Jobs whose SQL sorts the rows; their order is part of the answer.
ORDERED = {"table_row_counts", "item_key_multiplicity", "payment_key_multiplicity",
           "review_key_multiplicity", "items_per_order", "payments_per_order",
           "reviews_per_order", "orders_per_customer", "missing_by_status",
           "delivered_missing_dates", "canceled_but_delivered", "reversal_gap_outliers",
           "before_purchase_by_status", "delivered_before_carrier", "promise_accuracy_by_month",
           "installments_vs_lost_orders", "freight_by_distance_band"}


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    got_df = JOBS[name](spark, data_dir)
    got = rows_of_spark(got_df)
    want = rows_of_duckdb(duckdb_over(data_dir), REFERENCE_SQL[name])
    assert_same_rows(got, want, ordered=name in ORDERED)
