"""Zero-filled grids without cross joins.

A grid of (row of a small table) x (calendar step) is made by exploding a
generated date sequence on each row, so no join is needed to build it; counts
are then attached with an equi-join on the grid keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _date(d) -> Column:
    return F.lit(d).cast("date") if isinstance(d, (dt.date, str)) else d


def explode_range(df: DataFrame, name: str, start, end, step: str = "1 day") -> DataFrame:
    """Add ``name``: one row per date from ``start`` to ``end`` inclusive, per input row.

    An empty range (start after end) yields no rows.
    """
    s, e = _date(start), _date(end)
    seq = F.when(s <= e, F.sequence(s, e, F.expr(f"INTERVAL {step}")))
    return df.withColumn(name, F.explode(seq))


def spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day") -> DataFrame:
    """Gap-free days from ``start`` through ``end``; empty when start is after end."""
    n_days = (end - start).days + 1
    return (spark.range(max(n_days, 0))
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)))


def densify(grid: DataFrame, counts: DataFrame, keys: list[str],
            zero_cols: list[str]) -> DataFrame:
    """Left-join ``counts`` onto ``grid`` on ``keys`` and zero the missing counts.

    Keys compare with plain equality, so a NULL grid key never matches and its
    counts show 0. Columns of ``counts`` outside ``zero_cols`` stay NULL where
    nothing matched.
    """
    g, c = grid.alias("g"), counts.alias("c")
    cond = [F.col(f"g.{k}") == F.col(f"c.{k}") for k in keys]
    joined = g.join(c, cond, "left")
    extra = [x for x in counts.columns if x not in keys]
    cols = [F.col(f"g.{x}") for x in grid.columns]
    for x in extra:
        v = F.col(f"c.{x}")
        cols.append((F.coalesce(v, F.lit(0)).cast("long") if x in zero_cols else v).alias(x))
    return joined.select(*cols)
