"""Volume, key and missing-value profiles of raw tables.

Every operator is lazy and one aggregation deep: partial aggregates are
combined map-side before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import is_missing, trimmed


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (every row, repeats included).

    Sorted by count, then name. An empty table gives 0.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return union_all(parts).orderBy(F.col("row_count").asc(), F.col("table_name").asc())


def distinct_key_count(key: Sequence[str]) -> Column:
    """Distinct key values. A single-column NULL is no value; a composite key
    counts as a value even with NULL parts, and NULL parts equal each other."""
    if len(key) == 1:
        return F.count_distinct(F.col(key[0]))
    return F.count_distinct(F.struct(*[F.col(k) for k in key]))


def key_uniqueness(df: DataFrame, key: Sequence[str], label: str) -> DataFrame:
    """One row: ``name``, ``total_rows``, ``unique_keys``, ``duplicate_rows``."""
    return (df.agg(F.count(F.lit(1)).alias("total_rows"),
                   distinct_key_count(key).alias("unique_keys"))
              .select(F.lit(label).alias("name"), "total_rows", "unique_keys",
                      (F.col("total_rows") - F.col("unique_keys")).alias("duplicate_rows")))


def multiplicity(df: DataFrame, key: Sequence[str], size_name: str = "row_cnt_per_key",
                 count_name: str = "key_cnt") -> DataFrame:
    """Histogram of group sizes: for each size n, how many keys have exactly n rows.

    NULL key parts group together. Sorted by size. Two small shuffles: rows
    to keys (combined map-side), then keys to sizes.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.groupBy(F.col("_n").alias(size_name))
                   .agg(F.count(F.lit(1)).alias(count_name))
                   .orderBy(size_name))


def fanout_histogram(parent: DataFrame, child: DataFrame, on: str, counted: str,
                     size_name: str, count_name: str) -> DataFrame:
    """For every parent row, count the child rows with the same key and a non-NULL
    ``counted`` column; histogram those counts, zero included.

    Parent and child are co-grouped in one shuffle on the key (a union, then a
    grouped sum) instead of joined, so the fan-out is never materialised and a
    hot key is combined map-side. A repeated parent row is counted per copy.
    """
    parents = parent.select(F.col(on).alias("_k"), F.lit(1).alias("_copies"),
                            F.lit(0).alias("_children"))
    children = (child.where(F.col(on).isNotNull())
                     .select(F.col(on).alias("_k"), F.lit(0).alias("_copies"),
                             F.col(counted).isNotNull().cast("int").alias("_children")))
    per_key = (parents.unionByName(children)
                      .groupBy("_k")
                      .agg(F.sum("_copies").alias("_copies"),
                           F.sum("_children").cast("long").alias("_children"))
                      .where(F.col("_copies") > 0))
    return (per_key.groupBy(F.col("_children").alias(size_name))
                   .agg(F.sum("_copies").cast("long").alias(count_name))
                   .orderBy(size_name))


def identity_profile(df: DataFrame, record_id: str, entity_id: str) -> DataFrame:
    """Records against the entities behind them, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(record_id).alias("customer_id_cnt"),
        F.count_distinct(entity_id).alias("unique_customer_cnt"),
        F.count_if(F.col(entity_id).isNull()).alias("null_cnt"),
    )


def missing_counts(columns: Mapping[str, str]) -> list[Column]:
    """``count_if(missing)`` per column, named by the mapping's keys."""
    return [F.count_if(is_missing(src)).alias(name) for name, src in columns.items()]


def missing_profile(df: DataFrame, columns: Mapping[str, str], total_name: str = "total_orders",
                    by: str | None = None, by_name: str | None = None) -> DataFrame:
    """Row count and missing count per column, over the table or per trimmed ``by``.

    Missing means NULL or blank after trimming spaces. ``count_if`` gives 0,
    never NULL, over no rows. Grouped output is sorted by size, largest first,
    then by group with NULL last.
    """
    aggs = [F.count(F.lit(1)).alias(total_name), *missing_counts(columns)]
    if by is None:
        return df.agg(*aggs)
    name = by_name or by
    return (df.groupBy(trimmed(by).alias(name)).agg(*aggs)
              .orderBy(F.col(total_name).desc(), F.col(name).asc_nulls_last()))
