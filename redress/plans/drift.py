"""Changes in how the export codes its values, month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.functions import month_start

#: Staged columns whose values come from a fixed list of the regulator's.
CODED_COLUMNS = ["product", "sub_product", "issue", "sub_issue", "tags", "state_code", "submission_channel",
                 "company_response", "company_public_response", "is_timely_response"]


def export_drift(staged: DataFrame, first_month: dt.date, columns: list[str] = CODED_COLUMNS) -> DataFrame:
    """For each column and month with rows, how its values differ from the twelve months before.

    - ``new_values``: found in the month but nowhere in the year before;
    - ``missing_values``: found in each of the twelve months before but not in this one;
    - ``mix_shift``: half the summed difference between the values' shares of the
      month and of the year before, NULL being a value; from 0 to 1, and NULL
      if the year before has no rows.

    Rows are counted by column, month and value first. Each count then goes to
    its own month and, as a part of the year before, to the twelve that follow.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counted = (staged.select(month_start("received_date").alias("month"), values.alias("v"))
               .groupBy("month", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n")))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(12)))
    now = F.col("ahead") == 0
    compared = (counted.withColumn("ahead", ahead)
                .groupBy("column_name", F.add_months("month", F.col("ahead")).alias("month_start_date"), "value")
                .agg(F.sum(F.when(now, F.col("n")).otherwise(0)).alias("own"),
                     F.sum(F.when(now, 0).otherwise(F.col("n"))).alias("before"),
                     F.count_if(~now).alias("months_before")))
    month = Window.partitionBy("column_name", "month_start_date")
    shares = (compared.withColumn("all_own", F.sum("own").over(month)).withColumn("all_before", F.sum("before").over(month))
              .where((F.col("all_own") > 0) & (F.col("month_start_date") >= F.lit(first_month))))
    gone = (F.col("own") == 0) & (F.col("months_before") == 12)
    found = lambda condition: F.array_sort(F.collect_list(F.when(condition, F.col("value"))))  # without NULL
    shift = F.abs(F.col("own") / F.col("all_own") - F.try_divide(F.col("before"), F.col("all_before")))
    return shares.groupBy("column_name", "month_start_date").agg(
        found(F.col("before") == 0).alias("new_values"), found(gone).alias("missing_values"),
        (F.sum(shift) / 2).alias("mix_shift"))
