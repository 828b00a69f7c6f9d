"""Column expressions for raw marketplace text: blanks, zone-less dates, rates.

Everything here compiles to JVM expressions inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.model import TS_FORMAT

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnLike) -> Column:
    """Text with leading and trailing U+0020 spaces removed (tabs are kept)."""
    return F.trim(_col(c))


def blank_to_null(c: ColumnLike) -> Column:
    """NULL for NULL, empty or spaces-only text; otherwise the trimmed text."""
    return F.nullif(trimmed(c), F.lit(""))


def is_missing(c: ColumnLike) -> Column:
    """True when the value is NULL or blank after trimming spaces; never NULL."""
    return blank_to_null(c).isNull()


def parse_ts(c: ColumnLike) -> Column:
    """Parse a raw date as a zone-less timestamp; blank gives NULL.

    The parse is strict: text that is present but not ``yyyy-MM-dd HH:mm:ss``
    fails the job (under ANSI mode) instead of turning silently into NULL.
    """
    return F.to_timestamp_ntz(blank_to_null(c), F.lit(TS_FORMAT))


def seconds_between(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Whole seconds from ``earlier`` to ``later`` on zone-less timestamps."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later))


def calendar_days_between(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Calendar days from the date of ``earlier`` to the date of ``later``."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))


def month_start(ts: ColumnLike) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def rate(numerator: ColumnLike, denominator: ColumnLike, digits: int = 6) -> Column:
    """numerator / denominator as double, rounded; NULL when dividing by zero."""
    return F.round(F.try_divide(_col(numerator).cast("double"),
                                _col(denominator).cast("double")), digits)


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: ColumnLike, lng1: ColumnLike, lat2: ColumnLike,
                 lng2: ColumnLike) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
