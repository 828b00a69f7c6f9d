"""Stored quality outputs: the validation report and the quarantine of bad child rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import model
from orderlens.operators.lifecycle import is_before, with_parsed_dates
from orderlens.operators.profiling import distinct_key_count, missing_counts, union_all
from orderlens.plans.integrity import orphans_per_relationship
from orderlens.plans.validation import KEY_LABELS, MISSING_COLUMNS, STAGE_PAIRS
from orderlens.session import run_dir, shared_dir
from orderlens.sources import Tables

# ---------------------------------------------------------------- validation report

REPORT_COLUMNS = ("check", "subject", "value")


def _long(df: DataFrame, figures: dict[str, dict[str, str]]) -> DataFrame:
    """Unpivot a one-row aggregate into (check, subject, value) rows in one step.

    ``figures`` has a dict of subjects and columns for each check.
    """
    rows = [F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"), F.col(col).cast("long").alias("value"))
            for check, subjects in figures.items() for subject, col in subjects.items()]
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def validation_figures(t: Tables) -> DataFrame:
    """All raw-data figures as (check, subject, value); one scan and one aggregate per table.

    shop_orders also gives its missing values and stage reversals; orphans take
    one co-grouped aggregate per parent table.
    """
    parts = []
    for name in model.CORE_TABLES:
        table = t.get(name)
        aggregates = [F.count(F.lit(1)).alias("_rows"), distinct_key_count(model.KEYS[name]).alias("_keys")]
        figures = {"row_count": {name: "_rows"}, "duplicate_keys": {KEY_LABELS[name]: "_dups"}}
        if name == model.ORDERS:
            table = with_parsed_dates(table, model.DATE_COLUMNS)
            aggregates += missing_counts({f"_m_{k}": v for k, v in MISSING_COLUMNS.items()})
            aggregates += [F.count_if(is_before(a, b)).alias(f"_r_{n}") for n, (a, b) in STAGE_PAIRS.items()]
            figures["missing"] = {src: f"_m_{k}" for k, src in MISSING_COLUMNS.items()}
            figures["reversal"] = {n: f"_r_{n}" for n in STAGE_PAIRS}
        parts.append(_long(table.agg(*aggregates).withColumn("_dups", F.col("_rows") - F.col("_keys")), figures))
    parts.append(orphans_per_relationship(t).select(
        F.lit("orphans").alias("check"), F.col("relationship").alias("subject"),
        F.col("orphan_rows").alias("value")))
    return union_all(parts)


def write_validation_report(figures: DataFrame, target: str, run_id: str) -> None:
    """Append this run's figures to the report table, stamped with the run time.

    The run is marked ``failed`` when shop_orders.order_id repeats, since
    every mart downstream trusts that key.
    """
    failing = ((F.col("check") == "duplicate_keys")
               & (F.col("subject") == KEY_LABELS[model.ORDERS]) & (F.col("value") > 0))
    # The figures are a few dozen rows, so a window over all of them is cheap.
    status = F.when(F.max(failing.cast("int")).over(Window.partitionBy()) == 1,
                    F.lit("failed")).otherwise(F.lit("ok"))
    (figures.withColumn("run_status", status)
            .withColumn("run_id", F.lit(run_id))
            .withColumn("run_at", F.current_timestamp())
            .coalesce(1)
            .write.mode("append").parquet(target))


def report_path(spark: SparkSession) -> str:
    """The table to which every run of the checks adds its figures."""
    return f"{shared_dir(spark)}/orderlens/tables/validation_report"


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw-data checks in one job, store them, return this run's figures."""
    target = report_path(spark)
    run_id = uuid.uuid4().hex
    write_validation_report(validation_figures(Tables(spark, data_dir)), target, run_id)
    return (spark.read.parquet(target).where(F.col("run_id") == run_id)
                 .select(*REPORT_COLUMNS))

# ---------------------------------------------------------------- quarantine

CHILD_TABLES = (model.LINES, model.PAYMENTS, model.REVIEWS)
NULL_KEY_COLUMNS = {
    model.LINES: ("order_id", "order_item_id"),
    model.PAYMENTS: ("order_id", "payment_sequential"),
    model.REVIEWS: ("order_id", "review_id"),
}
# Copies of one distinct row are emitted in chunks of this size, each chunk
# its own row before the final explode, so a row repeated a billion times
# still spreads over many tasks.
COPY_CHUNK = 10_000


def classify_child_rows(child: DataFrame, key_cols: tuple[str, ...],
                        order_ids: DataFrame) -> DataFrame:
    """Distinct rows of a child table with ``_copies`` and the reason of their
    first copy: 'null_key', 'orphan_order' or 'clean'. Every later copy of a
    row whose key is complete is an 'exact_duplicate'."""
    distinct = child.groupBy(*child.columns).agg(F.count(F.lit(1)).alias("_copies"))
    known = order_ids.select("order_id").distinct().withColumn("_known", F.lit(True))
    null_key = F.lit(False)
    for c in key_cols:
        null_key = null_key | F.col(c).isNull()
    joined = distinct.join(known, "order_id", "left")
    reason = (F.when(null_key, "null_key")
               .when(F.col("_known").isNull(), "orphan_order").otherwise("clean"))
    return joined.withColumn("_first_reason", reason).drop("_known")


def expand_copies(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row ``count`` times, in chunks spread over tasks."""
    chunks = (rows.where(F.col(count) > 0)
                  .withColumn("_chunk", F.explode(F.sequence(
                      F.lit(0), F.floor((F.col(count) - 1) / COPY_CHUNK).cast("long")))))
    per_chunk = F.least(F.lit(COPY_CHUNK).cast("long"),
                        F.col(count) - F.col("_chunk") * COPY_CHUNK)
    return (chunks.repartition("_chunk", *[c for c in rows.columns if c != count][:2])
                  .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), per_chunk)))
                  .drop("_chunk", "_i", count))


def quarantine_tables(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Split each child table into ``<out>/<table>/clean`` and
    ``<out>/<table>/quarantine`` (with ``reason``), losing no row; return the
    row count per table and reason, read back from what was written."""
    counts = []
    for name in CHILD_TABLES:
        child = t.get(name)
        cols = child.columns
        classified_path = f"{out_dir}/{name}/_classified"
        classify_child_rows(child, NULL_KEY_COLUMNS[name], t.orders).write.mode(
            "overwrite").parquet(classified_path)
        classified = spark.read.parquet(classified_path)
        clean = classified.where(F.col("_first_reason") == "clean").select(*cols)
        clean.write.mode("overwrite").parquet(f"{out_dir}/{name}/clean")
        # The first copy has the row's own reason; later ones are duplicates unless the key is incomplete.
        reason, copies = F.col("_first_reason"), F.col("_copies")
        first = F.when(reason == "null_key", copies).when(reason == "orphan_order", 1).otherwise(0).cast("long")
        later = F.when(reason == "null_key", 0).otherwise(copies - 1).cast("long")
        rejected = F.array(F.struct(first.alias("_n"), reason.alias("reason")),
                           F.struct(later.alias("_n"), F.lit("exact_duplicate").alias("reason")))
        bad = expand_copies(classified.where((reason != "clean") | (copies > 1)).select(*cols, F.inline(rejected)), "_n")
        bad.write.mode("overwrite").parquet(f"{out_dir}/{name}/quarantine")
        written = (spark.read.parquet(f"{out_dir}/{name}/clean")
                        .select(F.lit("clean").alias("reason"))
                        .unionByName(spark.read.parquet(f"{out_dir}/{name}/quarantine")
                                          .select("reason")))
        counts.append(written.groupBy("reason").agg(F.count(F.lit(1)).alias("row_cnt"))
                             .select(F.lit(name).alias("table_name"), "reason", "row_cnt"))
    return union_all(counts)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split child tables into clean and quarantined rows with a reason."""
    return quarantine_tables(spark, Tables(spark, data_dir), run_dir(spark, "quarantine"))


def _quarantine_sql(name: str) -> str:
    null_key = " OR ".join(f"{c} IS NULL" for c in NULL_KEY_COLUMNS[name])
    known = "order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)"
    return f"""SELECT * FROM (
  WITH g AS (SELECT *, count(*) AS c FROM {name} GROUP BY ALL)
  SELECT '{name}' AS table_name, 'null_key' AS reason,
         CAST(coalesce(sum(c) FILTER (WHERE {null_key}), 0) AS BIGINT) AS row_cnt FROM g
  UNION ALL SELECT '{name}', 'exact_duplicate',
         CAST(coalesce(sum(c - 1) FILTER (WHERE NOT ({null_key})), 0) AS BIGINT) FROM g
  UNION ALL SELECT '{name}', 'orphan_order',
         count(*) FILTER (WHERE NOT ({null_key}) AND NOT {known}) FROM g
  UNION ALL SELECT '{name}', 'clean', count(*) FILTER (WHERE NOT ({null_key}) AND {known}) FROM g)
WHERE row_cnt > 0"""


QUARANTINE_BAD_ROWS_SQL = "\nUNION ALL\n".join(_quarantine_sql(n) for n in CHILD_TABLES)
