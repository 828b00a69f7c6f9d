"""Find every smallest set of columns that identifies a row.

Trying all sets of columns would count distinct values hundreds of times. Here
each pass over the rows tests only the smallest sets not yet ruled out. For a set
that fails, many pairs of rows that agree in it are looked up: all columns in
which such a pair agrees, and every part of them, are ruled out at once. What
is left when no set fails are the keys, and the search misses none.

Rows are compared by 128-bit hashes of their values, so long texts are read once.
Only the sets under test and up to ``GROUPS`` pairs for each reach the Spark driver;
their number depends on the columns, not on the rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import model
from orderlens.session import stored
from orderlens.sources import Tables

KEY_SCHEMA = "table_name string, key_columns string, column_cnt int"
SETS_SCHEMA = "table_name string, set_id int, places array<int>"
# Groups of equal rows looked up for each set that fails. The more there are, the fewer passes follow.
GROUPS = 256


def _hash(*values: Column) -> Column:
    """128 bits; NULL, which a hash skips, differs from every value."""
    marked = [part for v in values for part in (v, v.isNull())]
    return F.struct(F.xxhash64(*marked).alias("a"), F.xxhash64(F.lit(1), *marked).alias("b"))


def hashed_rows(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), F.array(*[_hash(F.col(f"`{c}`")) for c in df.columns]).alias("hashes"))


def smallest_open_sets(width: int, agreeing: Iterable[frozenset[int]]) -> list[frozenset[int]]:
    """The smallest sets of columns that lie within none of the ``agreeing`` sets."""
    found = [frozenset()]
    for agreed in agreeing:
        inside = [s for s in found if s <= agreed]
        found = [s for s in found if not s <= agreed]
        grown = {s | {c} for s in inside for c in range(width) if c not in agreed}
        found += [g for g in sorted(grown, key=lambda g: (len(g), sorted(g)))
                  if not any(f <= g for f in found) and not any(o < g for o in grown)]
    return found


def set_value(values: Column, seed: int) -> Column:
    """A short hash of a row's values in a set, so that little is shuffled for each row and set."""
    return F.xxhash64(F.lit(seed), values)


def equal_groups(tested: DataFrame) -> DataFrame:
    """(set_id, value) of up to ``GROUPS`` groups of rows with equal values in a set, for each set that has any.

    Groups of few rows are preferred, as their rows tend to agree in most columns.
    """
    equal = tested.groupBy("set_id", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (equal.groupBy("set_id", F.pmod("value", F.lit(GROUPS)).alias("part"))
            .agg(F.min_by("value", F.struct("n", "value")).alias("value")).select("set_id", "value"))


def agreeing_columns(rows: dict[str, DataFrame], sets: list[tuple[str, frozenset[int]]], seed: int) -> list[tuple[int, frozenset[int]]]:
    """For every set of columns that may be no key: its place in ``sets`` and the columns in which some two of its rows agree.

    Those are all columns of the set, unless two values have the same short hash by
    chance; another ``seed`` then tells them apart. A set that isn't returned is a key.
    Only tables with sets under test are read, and again only those in which one fails.
    """
    spark = next(iter(rows.values())).sparkSession

    def values_of(ids: Iterable[int]) -> DataFrame:
        places = spark.createDataFrame([(sets[i][0], i, sorted(sets[i][1])) for i in ids], SETS_SCHEMA)
        read = reduce(DataFrame.unionAll, [rows[name] for name in dict.fromkeys(sets[i][0] for i in ids)])
        values = F.transform("places", lambda i: F.get("hashes", i))
        return read.join(F.broadcast(places), "table_name").select("set_id", "hashes", set_value(values, seed).alias("value"))

    groups = equal_groups(values_of(range(len(sets)))).collect()
    if not groups:
        return []
    members = values_of(sorted({g.set_id for g in groups})).join(
        F.broadcast(spark.createDataFrame(groups, "set_id int, value long")), ["set_id", "value"])
    pairs = members.groupBy("set_id", "value").agg(F.min("hashes").alias("x"), F.max("hashes").alias("y"))
    agreed = F.filter(F.transform(F.arrays_zip("x", "y"), lambda p, i: F.when(p["x"] == p["y"], i)), lambda i: i.isNotNull())
    return [(r.set_id, frozenset(r.agreed)) for r in pairs.select("set_id", agreed.alias("agreed")).distinct().collect()]


def find_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """All smallest keys of every table; copies of a row count once.

    A table without rows has none. In a table with one row each column is a key.
    """
    rows = {name: stored(hashed_rows(name, df).distinct(), "hashed_rows") for name, df in tables.items()}
    # A table's first sets under test are its single columns.
    agreeing = {name: {frozenset()} for name in tables}
    proven: dict[str, set[frozenset[int]]] = {name: set() for name in tables}
    for seed in count():
        tested = [(name, s) for name, known in agreeing.items()
                  for s in smallest_open_sets(len(tables[name].columns), known) if s not in proven[name]]
        if not tested:
            break
        failed = agreeing_columns(rows, tested, seed)
        for i, agreed in failed:
            agreeing[tested[i][0]].add(agreed)
        no_keys = {i for i, _ in failed}
        for i, (name, s) in enumerate(tested):
            if i not in no_keys:
                proven[name].add(s)
    # Two rows that agree in something show that a table has rows; only the others are looked at.
    filled = [name for name, known in agreeing.items() if len(known) > 1 or not rows[name].isEmpty()]
    keys = [(name, ", ".join(tables[name].columns[c] for c in sorted(s)), len(s)) for name in filled for s in proven[name]]
    return spark.createDataFrame(sorted(keys), KEY_SCHEMA)


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of columns that identify a row, for each of the nine raw tables."""
    t = Tables(spark, data_dir)
    return find_keys(spark, {name: t.get(name) for name in model.ALL_TABLES})
