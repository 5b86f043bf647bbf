"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def days_between(start, end) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start)).cast("long")


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def quarter_start(d) -> Column:
    return F.trunc(_col(d), "quarter")


def year_month(d) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def is_weekend(d) -> Column:
    """Saturday or Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_col(d)).isin(1, 7)
