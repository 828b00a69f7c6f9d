"""Validation figures that each new load updates without reading the history.

Counts add up. Distinct keys don't, so a sketch of each table's keys is stored
beside them: sketches of two loads merge into the sketch of both, whatever keys
they share. A table that is loaded twice has twice the rows and the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import model
from orderlens.operators.lifecycle import is_before, with_parsed_dates
from orderlens.operators.profiling import missing_counts, union_all
from orderlens.plans.validation import KEY_LABELS, MISSING_COLUMNS, STAGE_PAIRS
from orderlens.sources import Tables
from orderlens.sources.published import new_version, publish, published_versions

TABLE = "validation_figures"
FIGURE = "check string, subject string, value long, sketch binary"
# 2**14 registers keep the error of a distinct count near 0.7 percent.
SKETCH_BITS = 14


def key_sketch(key: tuple[str, ...]):
    """Sketch of a table's distinct keys: a NULL is no key, a compound key may have NULL parts."""
    whole = F.col(key[0]) if len(key) == 1 else F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
    return F.hll_sketch_agg(whole, F.lit(SKETCH_BITS))


def load_figures(t: Tables) -> DataFrame:
    """The figures of one load, in one pass over each table."""
    parts = []
    for name in model.CORE_TABLES:
        rows = [("row_count", name, F.col("n"), None), ("unique_keys", KEY_LABELS[name], None, F.col("keys"))]
        table, figures = t.get(name), [F.count(F.lit(1)).alias("n"), key_sketch(model.KEYS[name]).alias("keys")]
        if name == model.ORDERS:
            table = with_parsed_dates(table, model.DATE_COLUMNS)
            figures += missing_counts({f"_m_{k}": v for k, v in MISSING_COLUMNS.items()})
            figures += [F.count_if(is_before(a, b)).alias(f"_r_{n}") for n, (a, b) in STAGE_PAIRS.items()]
            rows += [("missing", v, F.col(f"_m_{k}"), None) for k, v in MISSING_COLUMNS.items()]
            rows += [("reversal", n, F.col(f"_r_{n}"), None) for n in STAGE_PAIRS]
        structs = [F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"),
                            (F.lit(None) if value is None else value).cast("long").alias("value"),
                            (F.lit(None) if sketch is None else sketch).cast("binary").alias("sketch"))
                   for check, subject, value, sketch in rows]
        parts.append(table.agg(*figures).select(F.explode(F.array(*structs)).alias("f")).select("f.*"))
    return union_all(parts)


def add_load(t: Tables, root: str) -> None:
    """Merge the figures of a load into those stored at ``root``. Only the load and the stored figures are read."""
    spark = t.spark
    figures, stored_at = load_figures(t), published_versions(spark, root).get(TABLE)
    if stored_at:
        figures = figures.unionByName(spark.read.schema(FIGURE).parquet(stored_at))
    path = new_version(root, TABLE)
    (figures.groupBy("check", "subject").agg(F.sum("value").alias("value"), F.hll_union_agg("sketch").alias("sketch"))
            .coalesce(1).write.parquet(path))
    publish(spark, root, {TABLE: path})


def read_figures(spark: SparkSession, root: str) -> DataFrame:
    """(check, subject, value, estimate) over all loads; distinct keys are estimates, all else is exact."""
    figures = spark.read.schema(FIGURE).parquet(published_versions(spark, root)[TABLE])
    is_sketch = F.col("check") == "unique_keys"
    return figures.select("check", "subject", F.when(~is_sketch, F.col("value")).alias("value"),
                          F.when(is_sketch, F.hll_sketch_estimate("sketch")).alias("estimate"))
