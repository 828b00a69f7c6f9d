"""Order lifecycle checks: status exceptions, out-of-order stages and their gaps.

A *reversal* is a later stage stamped strictly before an earlier one; its
*gap* is the positive difference in seconds. Equal or missing dates are never
reversals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import is_missing, parse_ts, seconds_between, trimmed
from orderlens.operators.ranking import exact_quantiles


def with_parsed_dates(df: DataFrame, columns: Mapping[str, str],
                      suffix: str = "_ts") -> DataFrame:
    """Add ``<name><suffix>`` per raw date column: trimmed, blank as NULL, zone-less."""
    return df.withColumns({f"{name}{suffix}": parse_ts(src) for name, src in columns.items()})


def status_is(status: str, value: str) -> Column:
    """Status equals ``value`` after trimming spaces; case-sensitive; never NULL."""
    return F.coalesce(trimmed(status) == F.lit(value), F.lit(False))


def status_exceptions(df: DataFrame, status: str, value: str,
                      missing_any: Sequence[str] = (), present: Sequence[str] = ()) -> DataFrame:
    """Rows with the given trimmed status where any ``missing_any`` column is
    missing and every ``present`` column is present."""
    cond = status_is(status, value)
    if missing_any:
        miss = is_missing(missing_any[0])
        for c in missing_any[1:]:
            miss = miss | is_missing(c)
        cond = cond & miss
    for c in present:
        cond = cond & ~is_missing(c)
    return df.where(cond)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_before(later: Column | str, earlier: Column | str) -> Column:
    """``later`` strictly before ``earlier``, false when either is missing."""
    return F.coalesce(_col(later) < _col(earlier), F.lit(False))


def reversal_counts(df: DataFrame, pairs: Mapping[str, tuple[Column | str, Column | str]]) -> DataFrame:
    """One row: per name, how many rows have ``later < earlier`` (both present)."""
    return df.agg(*[F.count_if(is_before(later, earlier)).alias(name)
                    for name, (later, earlier) in pairs.items()])


def reversed_rows(df: DataFrame, later: Column | str, earlier: Column | str, gap_name: str,
                  min_gap_seconds: int | None = None) -> DataFrame:
    """Rows where ``later < earlier``, with ``gap_name`` = earlier - later in
    whole seconds; optionally only gaps strictly over ``min_gap_seconds``."""
    out = df.where(is_before(later, earlier)).withColumn(gap_name, seconds_between(_col(earlier), _col(later)))
    if min_gap_seconds is not None:
        out = out.where(F.col(gap_name) > F.lit(min_gap_seconds))
    return out


def gap_stats(gaps: DataFrame, gap: str) -> DataFrame:
    """Count, min, mean and max of a gap column; NULL statistics over no rows."""
    return gaps.agg(F.count(F.lit(1)).alias("order_cnt"),
                    F.min(gap).cast("long").alias("min_time_gap"),
                    F.avg(gap).cast("double").alias("avg_time_gap"),
                    F.max(gap).cast("long").alias("max_time_gap"))


def gap_distribution(gaps: DataFrame, gap: str, buckets: Mapping[str, tuple[int, int | None]],
                     median_name: str = "median_time_gap") -> DataFrame:
    """Count, exact interpolated median and disjoint buckets ``lo < gap <= hi``
    (``hi`` None: no upper bound). Over no rows: zero counts and NULL median.

    Rows with a NULL gap are not counted. The gaps are first reduced to
    (gap, count) rows; the counts and the distributed ``exact_quantiles``
    median both read that one reduction (its shuffle is reused), so the
    input is scanned once and only distinct gap values move on.
    """
    freq = (gaps.where(F.col(gap).isNotNull())
                .groupBy(gap).agg(F.count(F.lit(1)).alias("_n")))
    n = F.col("_n")
    counts = freq.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("order_cnt"),
        *[F.coalesce(F.sum(F.when((F.col(gap) > lo)
                                  & (F.lit(True) if hi is None else F.col(gap) <= hi), n)),
                     F.lit(0)).cast("long").alias(name)
          for name, (lo, hi) in buckets.items()])
    median = exact_quantiles(freq, gap, [0.5], [median_name], weight="_n").select(median_name)
    # Both sides hold exactly one row (or none for the median), so a left
    # outer join on TRUE pairs them without a cross product.
    return (counts.join(F.broadcast(median), F.lit(True), "left")
                  .select("order_cnt", median_name, *buckets.keys()))
