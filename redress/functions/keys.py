"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols) -> Column:
    """A 32-character lower-case hex key over one or more columns.

    Each value is written as ``<length>:<text>`` and NULL as ``N`` before
    hashing, so the encoding is injective: NULL differs from every text and
    ``('a-b', 'c')`` differs from ``('a', 'b-c')``.
    """
    parts = []
    for c in cols:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("N"))
                     .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.md5(F.concat_ws("|", *parts))
