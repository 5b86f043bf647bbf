"""Dimension lookups with a checked broadcast.

A dimension is broadcast only after its row count has been measured against a
limit; beyond the limit the join falls back to a shuffle join, where adaptive
execution splits skewed keys. Fact rows are never shuffled to resolve keys
while the dimension fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.config import run_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new folder under the session's checkpoint folder.

    The result is read back from Parquet, so its lineage is cut and it is
    computed exactly once (a reliable RDD checkpoint would compute it twice).
    """
    path = run_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sized_broadcast(df: DataFrame, max_rows: int, known_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``known_rows`` is a proven upper bound on the row count (for example the
    size of the table the frame was derived from); without it the rows are
    counted, which is an action, so pass a materialized or stored frame.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_join(left: DataFrame, dim: DataFrame, on: Column | list[str] | str,
                how: str = "left", max_rows: int | None = 2_000_000,
                known_rows: int | None = None) -> DataFrame:
    """Join ``left`` to a dimension, broadcasting it when its size allows.

    With ``max_rows`` None no hint is given and Spark applies its own check
    (the estimated size against ``spark.sql.autoBroadcastJoinThreshold``),
    which for a stored table is its file size.
    """
    if max_rows is None:
        return left.join(dim, on, how)
    return left.join(sized_broadcast(dim, max_rows, known_rows), on, how)
