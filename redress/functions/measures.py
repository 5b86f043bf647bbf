"""Rates, counts and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_of(flag) -> Column:
    """Aggregate: fraction of rows whose flag is true.

    A NULL flag counts as false and stays in the denominator.
    """
    return F.avg(F.when(_col(flag), F.lit(1.0)).otherwise(F.lit(0.0)))


def sum_where(pred) -> Column:
    """Aggregate: ``sum(case when pred then 1 else 0 end)``; NULL on no rows."""
    return F.sum(F.when(_col(pred), F.lit(1)).otherwise(F.lit(0))).cast("long")


def round_half_away(x, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    The value is scaled first so that the double itself is rounded, not its
    shortest decimal form.
    """
    scale = float(10 ** digits)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def percent_of(part, whole, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return round_half_away(F.lit(100.0) * _col(part) / _col(whole), digits)


def per_capita(count, population, per: float = 100_000.0, digits: int = 2) -> Column:
    """Count per ``per`` residents; NULL when the population is NULL or zero."""
    pop = _col(population)
    rate = _col(count).cast("double") * F.lit(per) / pop.cast("double")
    return F.when(pop.isNull() | (pop == 0), F.lit(None).cast("double")) \
        .otherwise(round_half_away(rate, digits))
