"""Aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_counts(col: str, values: list[str], suffix: str = "_count") -> list[Column]:
    """One count column per listed value, 0 when absent, in a single aggregate."""
    return [F.count_if(F.col(col) == F.lit(v)).alias(f"{v}{suffix}") for v in values]


def unpivot_counts(one_row: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per column."""
    cols = one_row.columns
    return one_row.unpivot([], cols, name_col, value_col)


def rows_to_checks(one_row: DataFrame, check_col: str = "check") -> DataFrame:
    """One-row frame of failure counts -> rows (check, failures, status)."""
    long = unpivot_counts(one_row, check_col, "failures")
    return long.select(
        F.col(check_col),
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))
