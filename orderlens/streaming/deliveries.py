"""Continuous late-delivery alerts from orders read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import model
from orderlens.functions import calendar_days_between
from orderlens.plans.customers import late_delivery
from orderlens.plans.marts import FLAGS_SQL_CTE, with_quality_flags
from orderlens.session import run_dir
from orderlens.streaming.sources import table_stream

ALERT_COLUMNS = ("order_id", "delivered_ts", "estimated_ts", "days_late")


def late_delivery_alerts(orders: DataFrame) -> DataFrame:
    """Delivered orders with valid dates that arrived after the promised day.

    Stateless, so it runs the same on a stream and on a table.
    """
    flagged = with_quality_flags(orders)
    return (flagged.where(F.col("ok_delay") & late_delivery())
                   .select("order_id", "delivered_ts", "estimated_ts",
                           calendar_days_between("delivered_ts", "estimated_ts")
                           .cast("int").alias("days_late")))


def run_late_delivery_alerts(spark: SparkSession, source: str, alerts: str, checkpoint: str,
                             files_per_batch: int | None = None) -> None:
    """Append alerts for the order files now available to the ``alerts`` table.

    The file sink commits each batch in its own log, so a restart from the
    checkpoint neither skips nor repeats an alert.
    """
    stream = late_delivery_alerts(table_stream(spark, source, model.ORDERS, files_per_batch))
    query = (stream.writeStream.format("parquet").outputMode("append")
                   .option("path", alerts).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def streaming_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery alerts from shop_orders read as a stream."""
    work = run_dir(spark, "streaming_late_deliveries")
    run_late_delivery_alerts(spark, f"{data_dir.rstrip('/')}/{model.ORDERS}.parquet",
                             f"{work}/alerts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/alerts").select(*ALERT_COLUMNS)


STREAMING_LATE_DELIVERIES_SQL = f"""
WITH {FLAGS_SQL_CTE}
SELECT order_id, delivered_ts, estimated_ts,
       CAST(date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER)
         AS days_late
FROM f WHERE ok_delay AND CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE)
"""
