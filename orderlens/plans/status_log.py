"""What the log of status changes tells: how orders move, where they stay, what rows contradict it.

The log repeats changes, comes out of order and writes one status in several
ways. A *stay* lasts from the change into a state until the order's next change
to another one. Stays are found with distributed running positions, so an order
with very many changes doesn't end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import model
from orderlens.functions import blank_to_null, parse_ts, seconds_between
from orderlens.operators.ranking import exact_quantiles, running_position
from orderlens.plans.sqlparts import blank, ts
from orderlens.session import stored
from orderlens.sources import Tables


def cleaned_status(c: str) -> Column:
    return F.lower(blank_to_null(c))


def cleaned_changes(log: DataFrame) -> DataFrame:
    """change_id, order_id, order_status, promised_date, changed_at (timestamp) of every row."""
    return log.select("change_id", "order_id", cleaned_status("order_status").alias("order_status"),
                      F.to_date(parse_ts("promised_date")).alias("promised_date"), parse_ts("changed_at").alias("changed_at"))


def distinct_changes(log: DataFrame) -> DataFrame:
    """Each change once, cleaned."""
    return cleaned_changes(log.dropDuplicates(["change_id"]))


def stays(changes: DataFrame, state: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per order and unbroken run of changes with equal ``state`` columns.

    Columns: order_id, the state, ``since``, ``until`` and ``next_<column>`` of the
    state that follows. The last three are NULL for an order's last stay, except
    ``since``. ``order`` begins with ``changed_at`` and makes changes unique.
    """
    placed = running_position(changes.select("order_id", *dict.fromkeys([*state, *order])), ["order_id"], order, carry=state)
    same = F.lit(True)
    for c in state:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    entries = placed.where((F.col("_pos") == 0) | ~same).drop("_pos", "_group_total", *[f"prev_{c}" for c in state])
    entries = running_position(entries, ["order_id"], order, carry=[*state, "changed_at"])
    fields = lambda prefix: [F.col(f"{prefix}{c}").alias(c) for c in state]
    ended = F.struct(*fields("prev_"), F.col("prev_changed_at").alias("since"), F.col("changed_at").alias("until"),
                     *[F.col(c).alias(f"next_{c}") for c in state])
    types = dict(changes.dtypes)
    lasting = F.struct(*fields(""), F.col("changed_at").alias("since"), F.lit(None).cast(types["changed_at"]).alias("until"),
                       *[F.lit(None).cast(types[c]).alias(f"next_{c}") for c in state])
    # An entry ends the stay before it, and an order's last entry begins a stay without an end.
    found = F.array(F.when(F.col("_pos") > 0, ended), F.when(F.col("_pos") == F.col("_group_total") - 1, lasting))
    return entries.select("order_id", F.explode(F.array_compact(found)).alias("s")).select("order_id", "s.*")


def status_stays(t: Tables) -> DataFrame:
    """Stays in a status; changes that repeat the status in force don't matter."""
    return stays(distinct_changes(t.status_log), ["order_status"], ["changed_at", "change_id"])


CHANGES_SQL_CTE = f"""ch AS (
  SELECT DISTINCT change_id, order_id, lower({blank('order_status')}) AS order_status,
    CAST({ts('promised_date')} AS DATE) AS promised_date, {ts('changed_at')} AS changed_at
  FROM order_status_log)"""

STAYS_SQL_CTE = f"""{CHANGES_SQL_CTE},
marked AS (SELECT *, row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w AS enters
           FROM ch WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)),
stays AS (SELECT order_id, order_status, changed_at AS since, lead(changed_at) OVER w AS until,
                 lead(order_status) OVER w AS next_order_status, lead(change_id) OVER w IS NULL AS lasts
          FROM marked WHERE enters WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id))"""

# ---------------------------------------------------------------- transitions


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often orders move from each status to each next one, and how long they stayed before.

    Stays without an end have no next status and no length. Stays are reduced to
    counts per length before the mean and the exact median.
    """
    found = stored(status_stays(Tables(spark, data_dir))
                   .select("order_id", F.col("order_status").alias("from_status"), F.col("next_order_status").alias("to_status"),
                           seconds_between("until", "since").alias("seconds")), "status_stays")
    pair = ["from_status", "to_status"]
    orders = found.groupBy(*pair).agg(F.count_distinct("order_id").alias("order_cnt"))
    lengths = stored(found.groupBy(*pair, "seconds").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("hours", F.col("seconds") / 3600), "stay_lengths")
    counts = lengths.groupBy(*pair).agg(F.sum("n").alias("stay_cnt"),
                                        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n") / 3600).alias("mean_hours"))
    medians = exact_quantiles(lengths, "hours", [0.5], ["median_hours"], by=pair, weight="n")
    same_pair = lambda other: (F.col("c.from_status").eqNullSafe(other["from_status"])
                               & F.col("c.to_status").eqNullSafe(other["to_status"]))
    # One row per pair of statuses from here on.
    share = F.col("stay_cnt") / F.sum("stay_cnt").over(Window.partitionBy("c.from_status"))
    return (counts.alias("c").join(orders, same_pair(orders)).join(medians, same_pair(medians), "left")
            .select("c.from_status", "c.to_status", "stay_cnt", "order_cnt", share.alias("share"), "mean_hours", "median_hours"))


STATUS_TRANSITIONS_SQL = f"""
WITH {STAYS_SQL_CTE},
h AS (SELECT *, (epoch(until) - epoch(since)) / 3600.0 AS hours FROM stays)
SELECT order_status AS from_status, next_order_status AS to_status, count(*) AS stay_cnt, count(DISTINCT order_id) AS order_cnt,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY order_status) AS DOUBLE) AS share,
       avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours
FROM h GROUP BY 1, 2
"""

# ---------------------------------------------------------------- rows that contradict the log

# Which change into a status dates an order's column: the first or the last one.
DATED_BY = {"order_purchase_timestamp": ("created", F.min), "order_approved_at": ("approved", F.min),
            "order_delivered_carrier_date": ("shipped", F.min), "order_delivered_customer_date": ("delivered", F.max)}


def status_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose row and log differ in the status or a date, or of which only one has a value."""
    t = Tables(spark, data_dir)
    log = t.status_log.dropDuplicates(["change_id"])
    latest = F.max_by(F.struct(cleaned_status("order_status").alias("order_status"),
                               blank_to_null("promised_date").alias("order_estimated_delivery_date")),
                      F.struct(parse_ts("changed_at"), "change_id"))
    last = log.groupBy("order_id").agg(latest.alias("last")).select("order_id", "last.*")
    as_text = lambda at: F.date_format(at, model.TS_FORMAT)
    entered = status_stays(t).groupBy("order_id").agg(
        *[as_text(pick(F.when(F.col("order_status") == status, F.col("since")))).alias(c) for c, (status, pick) in DATED_BY.items()])
    by_log = last.join(entered, "order_id")
    columns = ("order_status", "order_estimated_delivery_date", *DATED_BY)
    both = t.orders.alias("o").join(by_log.alias("l"), "order_id", "full")
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      (cleaned_status(f"o.{c}") if c == "order_status" else blank_to_null(f"o.{c}")).alias("order_value"),
                      F.col(f"l.{c}").alias("log_value")) for c in columns]
    return (both.select("order_id", F.explode(F.array(*pairs)).alias("p")).select("order_id", "p.*")
            .where(~F.col("order_value").eqNullSafe(F.col("log_value"))))


def _log_value_sql(column: str) -> str:
    if column not in DATED_BY:
        return f"l.{column}"
    status, pick = DATED_BY[column]
    return f"(SELECT strftime({pick.__name__}(since), '%Y-%m-%d %H:%M:%S') FROM stays s WHERE s.order_id = l.order_id AND s.order_status = '{status}')"


STATUS_LOG_MISMATCHES_SQL = f"""
WITH {STAYS_SQL_CTE},
l AS (SELECT order_id, arg_max(coalesce(lower({blank('order_status')}), ''), (changed_at, change_id)) AS order_status,
        arg_max(coalesce({blank('promised_date')}, ''), (changed_at, change_id)) AS order_estimated_delivery_date
      FROM order_status_log GROUP BY 1),
""" + "p AS (" + "\nUNION ALL ".join(
    f"SELECT order_id, '{c}' AS column_name, {'lower(' + blank('o.' + c) + ')' if c == 'order_status' else blank('o.' + c)} AS order_value, "
    f"nullif({_log_value_sql(c)}, '') AS log_value FROM shop_orders o FULL JOIN l USING (order_id)"
    for c in ("order_status", "order_estimated_delivery_date", *DATED_BY)) + """)
SELECT * FROM p WHERE order_value IS DISTINCT FROM log_value
"""
