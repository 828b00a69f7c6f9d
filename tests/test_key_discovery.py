"""Smallest keys against a trial of every set of columns."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens import model
from orderlens.plans import key_discovery as discovery
from orderlens.plans.key_discovery import find_keys, key_discovery, smallest_open_sets
from tests.helpers import duckdb_over


def keys_by_trial(con, table, columns):
    """Every set of columns, small ones first, by its number of distinct values."""
    def count(names):
        return con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(names)} FROM {table})").fetchone()[0]

    rows, keys = count(columns), []
    for size in range(1, len(columns) + 1):
        for names in combinations(columns, size):
            if not any(set(k) <= set(names) for k in keys) and count(names) == rows:
                keys.append(names)
    return {", ".join(k) for k in keys} if rows else set()


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_keys_match_a_trial_of_all_sets(spark, request, data):
    data_dir = request.getfixturevalue(data)
    got = key_discovery(spark, data_dir).collect()
    con = duckdb_over(data_dir)
    for table in model.ALL_TABLES:
        found = {r.key_columns for r in got if r.table_name == table}
        assert found == keys_by_trial(con, table, model.SCHEMAS[table].fieldNames()), table
    assert all(r.column_cnt == r.key_columns.count(",") + 1 for r in got)


def test_nulls_nans_copies_and_few_rows(spark):
    nan = float("nan")
    tables = {
        "empty": spark.createDataFrame([], "a int, b int"),
        "single": spark.createDataFrame([(1, None), (1, None)], "a int, b int"),
        "nulls": spark.createDataFrame([(None, 1), (None, 2), (0, 1)], "a int, b int"),
        "nans": spark.createDataFrame([(nan, "x"), (nan, "y"), (0.0, "y ")], "a double, `b.c` string")}
    got = {(r.table_name, r.key_columns) for r in find_keys(spark, tables).collect()}
    assert got == {("single", "a"), ("single", "b"), ("nulls", "a, b"), ("nans", "b.c")}


def test_open_sets_are_smallest():
    agreeing = [frozenset({0, 1}), frozenset({1, 2}), frozenset({3})]
    assert sorted(map(sorted, smallest_open_sets(4, agreeing))) == [[0, 2], [0, 3], [1, 3], [2, 3]]


def test_values_with_the_same_short_hash_are_told_apart(spark, monkeypatch):
    short = discovery.set_value
    monkeypatch.setattr(discovery, "set_value", lambda values, seed: short(values, seed) % (1 if seed < 2 else 2**40))
    rows = spark.createDataFrame([(i, i % 3, i // 3) for i in range(9)], "a int, b int, c int")
    assert {r.key_columns for r in find_keys(spark, {"t": rows}).collect()} == {"a", "b, c"}


def test_one_pass_finds_many_ways_to_agree(spark, monkeypatch):
    # For every two of the ten columns there are two rows that differ in these only.
    passes, search, width = [], discovery.agreeing_columns, 10
    monkeypatch.setattr(discovery, "agreeing_columns", lambda *args: passes.append(args) or search(*args))
    rows = [tuple(2 * i + (second and c in differ) for c in range(width))
            for i, differ in enumerate(combinations(range(width), 2)) for second in (False, True)]
    names = [f"c{i}" for i in range(width)]
    keys = {r.key_columns for r in find_keys(spark, {"t": spark.createDataFrame(rows, names)}).collect()}
    assert keys == {", ".join(some) for some in combinations(names, width - 1)}
    assert len(passes) == 2
