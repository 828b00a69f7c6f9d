"""Idempotent reload: replace a target table wholly with its source.

The repair for a double load. The target is overwritten, never appended to,
and the source is never the target, so no step reads and overwrites one path.
After the reload the key check runs again on the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import model
from orderlens.operators.profiling import distinct_key_count
from orderlens.session import path_exists


def _rows_and_duplicates(df: DataFrame, key: tuple[str, ...]) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), distinct_key_count(key).alias("k")).first()
    return int(row["n"]), int(row["n"] - row["k"])


def reload_table(spark: SparkSession, table: str, source: str, target: str) -> tuple[int, int]:
    """Overwrite ``target`` with the Parquet table at ``source``; return the
    target's row count before and after.

    Raises when the reloaded target holds more duplicate keys than its
    source, i.e. when the reload itself doubled rows.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("a reload may not read and overwrite the same path")
    schema = model.SCHEMAS[table]
    before = (spark.read.schema(schema).parquet(target).count()
              if path_exists(spark, target) else 0)
    src = spark.read.schema(schema).parquet(source)
    src.write.mode("overwrite").parquet(target)
    after, target_dups = _rows_and_duplicates(spark.read.schema(schema).parquet(target),
                                              model.KEYS[table])
    _, source_dups = _rows_and_duplicates(src, model.KEYS[table])
    if target_dups > source_dups:
        raise RuntimeError(f"{table}: reload left {target_dups} duplicate keys, "
                           f"source has {source_dups}")
    return before, after


def reload_tables(spark: SparkSession, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Reload each table from its (source, target) pair; one row per table with
    ``table_name``, ``rows_before`` and ``rows_after``."""
    rows = [(table, *reload_table(spark, table, source, target))
            for table, (source, target) in pairs.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
