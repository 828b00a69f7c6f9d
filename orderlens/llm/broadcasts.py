"""Broadcast a join side only when its counted size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is.

    Meant for stored tables of a few short columns; beyond the bound the join
    shuffles both sides. Counting stops at the bound.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
