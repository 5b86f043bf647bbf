"""Versioned records: latest versions and change histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Per non-NULL ``key``, the distinct rows holding the greatest ``order_col``.

    A NULL ``order_col`` is older than any value. Identical rows collapse
    first (map-side), the newest point per key is a partially aggregated max,
    and rows meet it in an equi-join, so a key holding a large share of the
    rows is split by adaptive skew handling instead of landing in one task.
    Differing rows at the same latest point all stay. The operation is
    idempotent: applying it again, or to its own output together with rows it
    already saw, gives the same result.
    """
    distinct = rows.where(F.col(key).isNotNull()).distinct()
    newest = distinct.groupBy(key).agg(F.max(order_col).alias("_newest"))
    return (distinct.join(newest, key)
            .where(F.col(order_col).eqNullSafe(F.col("_newest")))
            .drop("_newest").select(*rows.columns))


def changes_only(candidates: DataFrame, key: str, order: list[Column], tracked: list[str],
                 valid_from: str = "valid_from") -> DataFrame:
    """Keep the candidates whose tracked values differ from the previous kept row's.

    ``candidates`` of one key and position in ``order`` have the same tracked values.
    Walking each key's rows in ``order``, a row survives when its tracked
    values (NULL equal to NULL) differ from the row before it. Every survivor
    gets ``valid_to`` (the next survivor's ``valid_from``, NULL for the last)
    and ``is_current``.
    """
    w = Window.partitionBy(key).orderBy(*order)
    state = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(state).over(w)
    first = F.row_number().over(w) == 1
    kept = (candidates.withColumn("_keep", first | ~state.eqNullSafe(prev))
            .where(F.col("_keep")).drop("_keep"))
    w2 = Window.partitionBy(key).orderBy(*order)
    valid_to = F.lead(valid_from).over(w2)
    return kept.withColumn("valid_to", valid_to).withColumn("is_current",
                                                            F.col("valid_to").isNull())
