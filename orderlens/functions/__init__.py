"""Column expressions shared by the operators; all are built-in Spark functions."""

from orderlens.functions.columns import (
    blank_to_null,
    calendar_days_between,
    haversine_km,
    is_missing,
    month_start,
    parse_ts,
    rate,
    seconds_between,
    trimmed,
)

__all__ = [
    "blank_to_null", "calendar_days_between", "haversine_km", "is_missing",
    "month_start", "parse_ts", "rate", "seconds_between", "trimmed",
]
