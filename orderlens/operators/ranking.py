"""Positions and exact quantiles within groups, without holding a group in one task.

A window partitioned by a group key, or Spark's exact ``percentile``, puts a
whole group (or, with no group, the whole table) in one task. Here rows are
range-partitioned on (group, order) instead, so a hot group spans many
partitions. Each partition numbers its rows locally, and a small table of
per-partition totals (at most groups + partitions rows) supplies the offset
of every partition within its group: a distributed prefix sum.

The range boundaries come from a sample, so two evaluations of the same rows may
place them differently. The placed rows are therefore stored once, and both the
local numbering and the totals read them from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import stored


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    """Join condition on aliased frames where NULL keys match each other."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_position(df: DataFrame, by: Sequence[str], order: Sequence[str],
                     weight: str | None = None, carry: Sequence[str] = (),
                     partitions: int | None = None) -> DataFrame:
    """Add, per row, its place within its group under ``order``.

    Columns added:
      * ``_pos``: total weight (row count when ``weight`` is None) of the rows
        before this one in its group, so the first row has 0;
      * ``_group_total``: total weight of the group;
      * ``prev_<c>`` for each ``c`` in ``carry``: that column on the previous
        row of the group, NULL on the first.

    ``order`` should make rows unique within a group for ``prev_`` values to
    be deterministic. NULL group keys form a group.
    """
    by, order = list(by), list(order)
    w = F.col(weight) if weight else F.lit(1)
    n_parts = _partition_count(df, partitions)

    ranged = stored(df.repartitionByRange(n_parts, *by, *order)
                      .withColumn("_pid", F.spark_partition_id())
                      .withColumn("_w", w.cast("long")), "running_position")
    local_win = Window.partitionBy("_pid", *by).orderBy(*order)
    local = ranged.withColumn(
        "_local_before",
        F.coalesce(F.sum("_w").over(local_win.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    if carry:
        local = local.withColumn("_local_first", F.row_number().over(local_win) == 1)
    for c in carry:
        local = local.withColumn(f"_local_prev_{c}", F.lag(c).over(local_win))

    last_fields = [F.col(c).alias(c) for c in carry]
    summary = local.groupBy("_pid", *by).agg(
        F.sum("_w").alias("_part_w"),
        *([F.max_by(F.struct(*last_fields), F.struct(*[F.col(o) for o in order]))
           .alias("_last")] if carry else []))
    across = Window.partitionBy(*by).orderBy("_pid")
    summary = summary.select(
        "_pid", *by,
        F.coalesce(F.sum("_part_w").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_part_w").over(Window.partitionBy(*by)).alias("_group_total"),
        *([F.lag("_last").over(across).alias("_prev_last")] if carry else []))

    joined = local.alias("_l").join(summary.alias("_s"),
                                    _null_safe_on("_l", "_s", ["_pid", *by]))
    # Only the first row of a partition takes its previous value from the
    # summary; inside a partition a NULL on the previous row stays NULL.
    return joined.select(
        *[F.col(f"_l.{c}").alias(c) for c in df.columns],
        (F.col("_s._offset") + F.col("_l._local_before")).alias("_pos"),
        F.col("_s._group_total").alias("_group_total"),
        *[F.when(F.col("_l._local_first"), F.col("_s._prev_last")[c])
           .otherwise(F.col(f"_l._local_prev_{c}")).alias(f"prev_{c}") for c in carry])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str], by: Sequence[str] = (),
                    partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly between the
    two nearest ranks (``percentile_cont``; 1, 2, 5, 9 has median 3.5).

    Returns one row per group that has a non-NULL value, with the group
    columns, ``_n`` (the count) and one double column per name. Values are
    first reduced to (value, frequency), so repeats cost nothing; no task ever
    holds a whole group.

    ``weight`` names a column of row counts when ``df`` is already reduced to
    (group, value, count) rows, so a caller that needs other figures from the
    same rows reads its input once.
    """
    by = list(by)
    count = F.sum(weight) if weight else F.count(F.lit(1))
    freq = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(count.cast("long").alias("_freq")))
    ranked = running_position(freq, by, [value], weight="_freq", partitions=partitions)
    hits, picks = [], []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_group_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        ranked = ranked.withColumn(f"_frac{i}", pos - lo)
        in_lo = (F.col("_pos") <= lo) & (lo < F.col("_pos") + F.col("_freq"))
        in_hi = (F.col("_pos") <= hi) & (hi < F.col("_pos") + F.col("_freq"))
        ranked = ranked.withColumn(f"_lo{i}", F.when(in_lo, F.col(value).cast("double")))
        ranked = ranked.withColumn(f"_hi{i}", F.when(in_hi, F.col(value).cast("double")))
        hits.append(in_lo | in_hi)
        lo_v, hi_v, frac = F.max(f"_lo{i}"), F.max(f"_hi{i}"), F.max(f"_frac{i}")
        # lo + f * (hi - lo) is exact when both neighbours are equal.
        picks.append((lo_v + frac * (hi_v - lo_v)).alias(names[i]))
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    return (ranked.where(any_hit)
                  .groupBy(*by)
                  .agg(F.max("_group_total").alias("_n"), *picks))


def running_totals(df: DataFrame, by: Sequence[str], order: str, weights: Sequence[str],
                   partitions: int | None = None) -> DataFrame:
    """Per group and value of ``order``, the totals of all strictly earlier rows.

    Returns one row per (``by``, ``order``) with ``before_<w>`` for each of
    ``weights`` (0 where nothing came before; NULL weights count as 0). Rows of
    the same moment don't see each other. Like ``running_position`` this spreads
    a group over as many tasks as its rows need.
    """
    by = list(by)
    sums = df.groupBy(*by, order).agg(*[F.coalesce(F.sum(w), F.lit(0)).cast("long").alias(w) for w in weights])
    ranged = stored(sums.repartitionByRange(_partition_count(df, partitions), *by, order)
                        .withColumn("_pid", F.spark_partition_id()), "running_totals")

    def earlier(w: str, window) -> Column:
        return F.coalesce(F.sum(w).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    local = Window.partitionBy("_pid", *by).orderBy(order)
    across = Window.partitionBy(*by).orderBy("_pid")
    offsets = ranged.groupBy("_pid", *by).agg(*[F.sum(w).alias(w) for w in weights])
    offsets = offsets.select("_pid", *by, *[earlier(w, across).alias(f"_offset_{w}") for w in weights])
    rows = ranged.select("_pid", *by, order, *[earlier(w, local).alias(f"_local_{w}") for w in weights])
    joined = rows.alias("_l").join(offsets.alias("_s"), _null_safe_on("_l", "_s", ["_pid", *by]))
    return joined.select(*[F.col(f"_l.{c}").alias(c) for c in (*by, order)],
                         *[(F.col(f"_local_{w}") + F.col(f"_offset_{w}")).alias(f"before_{w}") for w in weights])
