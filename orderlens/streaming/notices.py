"""Notices from streams: orders stuck in one status, and deliveries nobody reviewed.

Whether a notice is due depends on rows that may still be on their way, so rows
are first appended to a landing table, exactly once, and the notices are then
worked out from all that has landed. The result doesn't depend on the order of
arrival. A notice that a late row disproves leaves the published table; one that
stays keeps the number of the run that first gave it, so whoever sends messages
asks for the notices given after the last run handled and sends none twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens import model
from orderlens.functions import parse_ts
from orderlens.plans.marts import FLAGS_SQL_CTE, with_quality_flags
from orderlens.plans.sqlparts import ts
from orderlens.plans.status_log import STAYS_SQL_CTE, status_stays
from orderlens.session import run_dir
from orderlens.sources import Tables
from orderlens.sources.published import new_version, publish, published_versions, read_published
from orderlens.streaming.sources import table_stream

STUCK, UNREVIEWED = "stuck_orders", "unreviewed_deliveries"
STUCK_KEY, UNREVIEWED_KEY = ("order_id", "since"), ("order_id",)

# Days an order may stay in a status; final ones have no limit.
STAY_DAYS, OTHER_STAY_DAYS = {"shipped": 30}, 7
FINAL_STATUSES = ("delivered", "canceled", "unavailable")
REVIEW_DAYS = 14


def land(stream: DataFrame, root: str, table: str) -> StreamingQuery:
    """Append what is now available to a landing table; a restart neither skips nor repeats rows."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("path", f"{root}/landed/{table}").option("checkpointLocation", f"{root}/checkpoints/{table}")
            .trigger(availableNow=True).start())


def replace_notices(found: DataFrame, table: str, root: str, key: Sequence[str]) -> None:
    """Publish ``found`` as the notices that hold now, each with the run that first gave it."""
    spark = found.sparkSession
    before, runs = published_versions(spark, root), f"{table}_runs"
    run = F.lit(int(before.get(runs, 0)) + 1)
    if table in before:
        given = spark.read.parquet(before[table]).select(*key, "given_in")
        found = found.join(given, list(key), "left").withColumn("given_in", F.coalesce("given_in", run))
    else:
        found = found.withColumn("given_in", run)
    path = new_version(root, table)
    found.write.parquet(path)
    publish(spark, root, {table: path, runs: str(int(before.get(runs, 0)) + 1)})


def notices(spark: SparkSession, table: str, root: str, after_run: int = 0) -> DataFrame:
    """The notices that hold, of those first given after run ``after_run``."""
    return read_published(spark, table, root).where(F.col("given_in") > after_run)


# ---------------------------------------------------------------- stuck orders


def stuck_orders(log: DataFrame) -> DataFrame:
    """Stays in a status beyond its limit; one without an end lasts until the log's latest change."""
    found = status_stays(Tables(log.sparkSession, frames={model.STATUS_LOG: log}))
    # One row, so broadcasting it is safe at any scale.
    latest = log.agg(F.max(parse_ts("changed_at")).alias("latest"))
    status = F.coalesce("order_status", F.lit(""))
    days = F.lit(OTHER_STAY_DAYS)
    for name, limit in STAY_DAYS.items():
        days = F.when(status == name, limit).otherwise(days)
    return (found.where(~status.isin(*FINAL_STATUSES)).join(F.broadcast(latest))
            .withColumn("alert_at", F.col("since") + F.make_dt_interval(days))
            .where(F.coalesce("until", "latest") > F.col("alert_at"))
            .select("order_id", "since", status.alias("order_status"), "alert_at"))


def update_stuck_orders(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> None:
    """Take in the log files now available under ``source`` and bring the alerts up to date."""
    land(table_stream(spark, source, model.STATUS_LOG, files_per_batch), root, model.STATUS_LOG).awaitTermination()
    log = spark.read.schema(model.SCHEMAS[model.STATUS_LOG]).parquet(f"{root}/landed/{model.STATUS_LOG}")
    replace_notices(stuck_orders(log), STUCK, root, STUCK_KEY)


def stuck_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that stayed too long in one status, from the status log read as a stream."""
    root = run_dir(spark, "stuck_order_alerts")
    update_stuck_orders(spark, f"{data_dir.rstrip('/')}/{model.STATUS_LOG}.parquet", root)
    return notices(spark, STUCK, root).drop("given_in")


STUCK_ORDER_ALERTS_SQL = f"""
WITH {STAYS_SQL_CTE},
a AS (SELECT order_id, since, coalesce(order_status, '') AS order_status,
        since + CASE WHEN order_status = 'shipped' THEN INTERVAL 30 DAY ELSE INTERVAL 7 DAY END AS alert_at,
        coalesce(until, (SELECT max(changed_at) FROM ch)) AS lasted_until FROM stays)
SELECT order_id, since, order_status, alert_at FROM a
WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable') AND lasted_until > alert_at
"""

# ---------------------------------------------------------------- unreviewed deliveries


def completed_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders with the time by which a review is expected. Stateless, so it runs on a stream."""
    return (with_quality_flags(orders).where(F.col("is_completed") & F.col("delivered_ts").isNotNull())
            .select("order_id", "customer_id", "delivered_ts",
                    (F.col("delivered_ts") + F.make_dt_interval(F.lit(REVIEW_DAYS))).alias("due_at")))


def unreviewed(deliveries: DataFrame, answers: DataFrame) -> DataFrame:
    """Deliveries without an answer by their due time, once answers from after that time have come.

    An order that was sent again counts with its latest delivery.
    """
    # One row, so broadcasting it is safe at any scale.
    latest = answers.agg(F.max("answered_at").alias("latest"))
    first = answers.groupBy("order_id").agg(F.min("answered_at").alias("answered_at"))
    last = F.max(F.struct("delivered_ts", "due_at", "customer_id"))
    return (deliveries.groupBy("order_id").agg(last.alias("d")).select("order_id", "d.*")
            .join(F.broadcast(latest), F.col("due_at") <= F.col("latest"))
            .join(first, "order_id", "left")
            .where(F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at")))
            .select("order_id", "customer_id", "delivered_ts", "due_at"))


def update_unreviewed(spark: SparkSession, orders: str, reviews: str, root: str, files_per_batch: int | None = None) -> None:
    """Take in the order and review files now available and bring the reminders up to date."""
    answers = (table_stream(spark, reviews, model.REVIEWS, files_per_batch)
               .select("order_id", parse_ts("review_answer_timestamp").alias("answered_at")))
    deliveries = completed_deliveries(table_stream(spark, orders, model.ORDERS, files_per_batch))
    running = [land(deliveries, root, "deliveries"), land(answers, root, "answers")]
    for query in running:
        query.awaitTermination()
    landed = [spark.read.schema(s.schema).parquet(f"{root}/landed/{name}")
              for s, name in ((deliveries, "deliveries"), (answers, "answers"))]
    replace_notices(unreviewed(*landed), UNREVIEWED, root, UNREVIEWED_KEY)


def unreviewed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders without a review after 14 days, from orders and reviews read as streams."""
    root, data = run_dir(spark, "unreviewed_deliveries"), data_dir.rstrip("/")
    update_unreviewed(spark, f"{data}/{model.ORDERS}.parquet", f"{data}/{model.REVIEWS}.parquet", root)
    return notices(spark, UNREVIEWED, root).drop("given_in")


UNREVIEWED_DELIVERIES_SQL = f"""
WITH {FLAGS_SQL_CTE},
r AS (SELECT order_id, {ts('review_answer_timestamp')} AS answered_at FROM order_reviews),
d AS (SELECT order_id, customer_id, delivered_ts, delivered_ts + INTERVAL 14 DAY AS due_at
      FROM f WHERE is_completed AND delivered_ts IS NOT NULL)
SELECT * FROM d WHERE due_at <= (SELECT max(answered_at) FROM r)
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.order_id = d.order_id AND r.answered_at <= d.due_at)
"""
