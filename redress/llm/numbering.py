"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def number_rows(rows: DataFrame, by: str, name: str, rows_per_part: int = 50_000) -> DataFrame:
    """Add ``name``: 0, 1, ... for the rows of each value of ``by``, in no particular order.

    ``rows`` is a stored table with a distinct ``_row`` on each row. Every group
    is dealt over parts; a part is numbered by itself and starts where the parts
    before it end, so a group that holds most rows is no task's burden.
    """
    parts = max(1, rows.count() // rows_per_part)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(parts)))
    before = W.partitionBy(by).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (dealt.groupBy(by, "_part").count()
               .select(by, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = F.row_number().over(W.partitionBy(by, "_part").orderBy("_row"))
    return (dealt.withColumn("_within", within).join(offsets, [by, "_part"])
            .withColumn(name, F.col("_before") + F.col("_within") - 1).drop("_part", "_before", "_within"))
