"""Months in which the sales level of a state or category changed for good.

A series of monthly revenue is cut into stretches with a level of their own. More
cuts always fit better, so each costs as much as chance alone would gain: twice
the noise times the logarithm of the length. The noise is taken from month-to-month
differences, which a few changes of level hardly touch. Of all ways to cut, the
cheapest is found by building up the best cuts of every end of the series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.operations import completed_sales
from orderlens.sources import Tables

MIN_MONTHS = 3
# Costs this close are equal; then fewer cuts win, then earlier ones.
SAME_COST = 1e-9
BREAK = "dimension string, member string, month date, mean_before double, mean_after double"


def _better(a: tuple[float, tuple[int, ...]], b: tuple[float, tuple[int, ...]]) -> bool:
    if not math.isclose(a[0], b[0], rel_tol=SAME_COST):
        return a[0] < b[0]
    return (len(a[1]), a[1]) < (len(b[1]), b[1])


def level_cuts(values: np.ndarray, min_length: int = MIN_MONTHS) -> tuple[int, ...]:
    """Where new levels begin, as positions in the series; none if one level fits best."""
    n = len(values)
    if n < 2 * min_length:
        return ()
    per_cut = (np.diff(values) ** 2).mean() * math.log(n)
    # Sums over stretches come from running sums around the mean, so that large levels don't blur them.
    around = values - values.mean()
    sums, squares = np.r_[0, around.cumsum()], np.r_[0, (around ** 2).cumsum()]
    best: dict[int, tuple[float, tuple[int, ...]]] = {}
    for start in range(n - min_length, -1, -1):
        ends = np.r_[start + min_length:n + 1]
        misfit = np.maximum(0, squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start))
        for end, cost in zip(ends.tolist(), misfit.tolist()):
            if end == n:
                option = (cost, ())
            elif end in best:
                option = (cost + per_cut + best[end][0], (end, *best[end][1]))
            else:
                continue
            if start not in best or _better(option, best[start]):
                best[start] = option
    return best[0][1]


def series_breaks(series: pd.DataFrame) -> pd.DataFrame:
    """The breaks of one series with the mean level before and after each."""
    series = series.sort_values("month")
    values = series["revenue"].to_numpy(dtype=float)
    cuts = level_cuts(values)
    edges = (0, *cuts, len(values))
    levels = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({"dimension": series["dimension"].iloc[0], "member": series["member"].iloc[0],
                         "month": series["month"].iloc[list(cuts)].to_numpy(), "mean_before": levels[:-1], "mean_after": levels[1:]})


def monthly_revenue(t: Tables) -> DataFrame:
    """Revenue per month for every buyer state and every category, months without sales as 0."""
    members = F.explode(F.array(F.struct(F.lit("state").alias("dimension"), F.col("state").alias("member")),
                                F.struct(F.lit("category").alias("dimension"), F.col("category").alias("member"))))
    sold = (completed_sales(t).select("month", "price", members.alias("m"))
            .groupBy("m.dimension", "m.member", "month").agg(F.sum("price").cast("double").alias("revenue")))
    # From here on a row per series and month.
    span = sold.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months"))
    calendar = (sold.select("dimension", "member").distinct().join(F.broadcast(span), F.lit(True))
                .select("dimension", "member", F.explode("months").alias("month")))
    return calendar.join(sold, ["dimension", "member", "month"], "left").fillna(0.0, ["revenue"])


def kpi_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting changes in monthly sales per buyer state and per category; a series is one row per month."""
    return monthly_revenue(Tables(spark, data_dir)).groupBy("dimension", "member").applyInPandas(series_breaks, BREAK)
