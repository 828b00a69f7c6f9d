"""Each order's status and promised day with the period in which they held, kept up to date load by load.

The store holds the changes seen so far that count and the periods made of them, both cut by
the month of an order's first change. A load is mostly about recent orders, so
adding it rewrites their months and leaves the rest of the history alone. A
change that arrives late is put into its place, and one that arrives again
changes nothing, so the order of loads doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import month_start
from orderlens.plans.status_log import cleaned_changes, stays
from orderlens.session import stored
from orderlens.sources.published import new_version, publish, published_versions

STATE = ("order_status", "promised_date")
CHANGES, PERIODS = "order_changes", "order_history"
PERIOD = "order_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, order_status string, promised_date date"
CHANGE = ("order_id string, changed_at timestamp_ntz, change_id long, order_status string, promised_date date, "
          "opened date, begins boolean, valid_to timestamp_ntz")
# An order with more changes than this is spread over many tasks; others are settled in one task each.
CROWDED = 1_000_000


def settled(changes: DataFrame) -> DataFrame:
    """The last of an order's changes in each second. The others never count again, whatever comes later."""
    last = F.max(F.struct("change_id", *STATE)).alias("last")
    return changes.groupBy("order_id", "changed_at").agg(last).select("order_id", "changed_at", "last.*")


def with_periods(changes: DataFrame) -> DataFrame:
    """Settled changes with the month of their order, whether a period begins with them and when it ends.

    All steps work order by order, so the rows are shuffled once.
    """
    order, state = Window.partitionBy("order_id"), F.struct(*STATE)
    in_time = order.orderBy("changed_at")
    later = order.orderBy(F.desc("changed_at")).rowsBetween(Window.unboundedPreceding, -1)
    return (settled(changes.repartition("order_id"))
            .withColumns({"opened": month_start(F.first("changed_at").over(in_time)),
                          "begins": ~state.eqNullSafe(F.lag(state).over(in_time))})
            .withColumn("valid_to", F.last(F.when(F.col("begins"), F.col("changed_at")), ignorenulls=True).over(later)))


def with_crowded_periods(changes: DataFrame) -> DataFrame:
    """The same for few orders with very many changes, none of which ends up in one task."""
    changes = stored(settled(changes), "crowded_orders")
    opened = changes.groupBy("order_id").agg(month_start(F.min("changed_at")).alias("opened"))
    begun = stays(changes, STATE, ["changed_at"]).select("order_id", F.col("since").alias("changed_at"), F.lit(True).alias("begins"),
                                                         F.col("until").alias("valid_to"))
    return (changes.join(F.broadcast(opened), "order_id").join(begun, ["order_id", "changed_at"], "left")
            .withColumn("begins", F.coalesce("begins", F.lit(False))))


def _months(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """Folder by month of a stored table, months without orders left out."""
    cut = f"{table}/"
    return {name[len(cut):]: path for name, path in published_versions(spark, root).items() if name.startswith(cut) and path}


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_order_history(spark: SparkSession, root: str) -> DataFrame:
    """All periods: order_id, valid_from, valid_to, order_status, promised_date."""
    return _read(spark, list(_months(spark, root, PERIODS).values()), PERIOD)


def orders_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The state of every order that existed at a moment, given as 'yyyy-MM-dd HH:mm:ss'."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def add_status_load(log: DataFrame, root: str) -> None:
    """Add a load of the status log to the store at ``root``; readers see all of it or nothing.

    Changes without an order or a time have no place in the history and are left out.
    """
    spark = log.sparkSession
    new = stored(cleaned_changes(log).where("order_id IS NOT NULL AND changed_at IS NOT NULL"), "status_load")
    before = _months(spark, root, CHANGES)
    # Only ids and months are read of the whole history.
    known = _read(spark, list(before.values()), CHANGE).groupBy("order_id", "opened").agg(F.count("*").alias("known"))
    first = new.groupBy("order_id").agg(month_start(F.min("changed_at")).alias("first"), F.count("*").alias("added"))
    # An order stays in its month unless a change comes to light from before it.
    months = F.when(F.col("first").isNotNull(), F.array_compact(F.array("opened", F.least("opened", "first"))))
    crowded = F.coalesce("known", F.lit(0)) + F.coalesce("added", F.lit(0)) > CROWDED
    found = first.join(known, "order_id", "full").agg(F.array_distinct(F.flatten(F.collect_set(months))).alias("months"),
                                                      F.collect_list(F.when(crowded, F.col("order_id"))).alias("crowded")).first()
    months = {str(month) for month in found.months}
    if not months:
        return

    old = _read(spark, [path for month, path in before.items() if month in months], CHANGE)
    columns = ["order_id", "changed_at", "change_id", *STATE]
    changes = old.select(columns).unionByName(new.select(columns))
    if found.crowded:
        many = F.col("order_id").isin(found.crowded)
        made = with_periods(changes.where(~many)).unionByName(with_crowded_periods(changes.where(many)))
    else:
        made = with_periods(changes)
    folders = {table: new_version(root, table) for table in (CHANGES, PERIODS)}
    by_month = made.withColumn("month", F.col("opened")).repartitionByRange("month", "order_id")
    by_month.write.partitionBy("month").parquet(folders[CHANGES])
    made = _read(spark, [folders[CHANGES]], CHANGE)
    (made.where("begins").select("order_id", F.col("changed_at").alias("valid_from"), "valid_to", *STATE, F.col("opened").alias("month"))
     .write.partitionBy("month").parquet(folders[PERIODS]))

    filled = [r.opened for r in made.select("opened").distinct().collect()]
    versions = {f"{table}/{month}": "" for table in folders for month in months}
    versions |= {f"{table}/{month}": f"{folder}/month={month}" for table, folder in folders.items() for month in filled}
    publish(spark, root, versions)
