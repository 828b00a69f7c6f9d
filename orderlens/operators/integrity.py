"""Row-level integrity: exact copies against key collisions, orphans, join fan-out.

Parents and children are co-grouped (a tagged union, then one grouped
aggregate on the key) rather than joined: one shuffle, combined map-side, so a
hot key costs one row per task and no fan-out is ever materialised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_audit(df: DataFrame, key: Sequence[str], label: str,
                    label_name: str = "table_name") -> DataFrame:
    """One row: ``total_rows``, ``exact_duplicate_rows`` (rows minus distinct whole
    rows) and ``same_key_extra_rows`` (distinct rows minus distinct keys).

    NULL equals NULL in both distinctness tests. Two shuffles: whole rows,
    then keys; both are combined map-side.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keys = whole.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"),
                                   F.sum("_copies").alias("_copies"))
    return keys.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
                    F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("_distinct_rows"),
                    F.count(F.lit(1)).alias("_distinct_keys")).select(
        F.lit(label).alias(label_name), "total_rows",
        (F.col("total_rows") - F.col("_distinct_rows")).alias("exact_duplicate_rows"),
        (F.col("_distinct_rows") - F.col("_distinct_keys")).alias("same_key_extra_rows"))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Each group of rows equal in every column (NULL equal NULL) once; rows that
    differ in any column all stay. Idempotent."""
    return df.dropDuplicates()


def dimension_key_profile(df: DataFrame, key: str, label: str) -> DataFrame:
    """Rows against distinct non-NULL key values; a NULL key shows as a duplicate."""
    return (df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_distinct(key).alias("unique_keys"))
              .select(F.lit(label).alias("name"), "total_rows", "unique_keys",
                      (F.col("total_rows") - F.col("unique_keys")).alias("duplicate_rows")))


def orphan_counts(parent: DataFrame, key: str, children: Mapping[str, DataFrame]) -> DataFrame:
    """One row per child table, named in ``relationship``: ``child_rows``, ``null_key_rows``
    and ``orphan_rows`` (non-NULL child keys equal to no parent key, exact text match).

    All children of a parent are counted together, so the parent is read once.
    """
    counts = {label: f"_c{i}" for i, label in enumerate(children)}
    parts = [parent.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.lit(1).alias("_parent"), *[F.lit(0).alias(c) for c in counts.values()])]
    for label, child in children.items():
        parts.append(child.select(F.col(key).alias("_k"), F.lit(0).alias("_parent"),
                                  *[F.lit(int(other == label)).alias(c) for other, c in counts.items()]))
    per_key = (reduce(DataFrame.unionByName, parts).groupBy("_k")
               .agg(F.max("_parent").alias("_has_parent"), *[F.sum(c).alias(c) for c in counts.values()]))
    no_key = F.col("_k").isNull()
    wanted = {"child_rows": F.lit(True), "null_key_rows": no_key, "orphan_rows": ~no_key & (F.col("_has_parent") == 0)}
    totals = per_key.agg(*[F.coalesce(F.sum(F.when(rows, F.col(c))), F.lit(0)).cast("long").alias(f"{c}_{name}")
                           for c in counts.values() for name, rows in wanted.items()])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("relationship"), *[F.col(f"{c}_{name}").alias(name) for name in wanted])
        for label, c in counts.items()])))


def join_fanout(parent: DataFrame, children: Mapping[str, DataFrame], on: str) -> DataFrame:
    """Per parent key: ``_copies`` (parent rows) and one count column per child
    (child rows with that key), for keys that have a parent row. NULL keys
    match no child; NULL-key parent rows form one group of their own."""
    names = list(children)
    zero = {n: F.lit(0).alias(n) for n in names}
    parts = [parent.select(F.col(on).alias("_k"), F.lit(1).alias("_copies"), *zero.values())]
    for n, df in children.items():
        parts.append(df.where(F.col(on).isNotNull()).select(
            F.col(on).alias("_k"), F.lit(0).alias("_copies"),
            *[F.lit(1 if m == n else 0).alias(m) for m in names]))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return (unioned.groupBy("_k")
                   .agg(F.sum("_copies").cast("long").alias("_copies"),
                        *[F.sum(n).cast("long").alias(n) for n in names])
                   .where(F.col("_copies") > 0))


def join_inflation(parent: DataFrame, children: Mapping[str, DataFrame], on: str) -> DataFrame:
    """Rows a naive left join of the parent to all children would produce,
    computed from per-key counts without running that join.

    One row: ``order_cnt`` (parent rows), ``joined_rows`` (sum over parent rows
    of the product of max(child count, 1)) and ``inflated_orders`` (parent rows
    whose product exceeds 1).
    """
    per_key = join_fanout(parent, children, on)
    product = F.lit(1).cast("long")
    for n in children:
        product = product * F.greatest(F.col(n), F.lit(1))
    per_key = per_key.withColumn("_product", product)
    return per_key.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("order_cnt"),
        F.coalesce(F.sum(F.col("_copies") * F.col("_product")), F.lit(0))
         .cast("long").alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.col("_product") > 1, F.col("_copies"))), F.lit(0))
         .cast("long").alias("inflated_orders"))
