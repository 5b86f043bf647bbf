"""Tables made ahead for the dashboard and its early warnings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.functions import month_start
from redress.operators import sized_broadcast

FILTERS = {"all_months": "month_start_date", "all_groups": "product_group", "all_states": "state_code"}


def dashboard_cube(fact: DataFrame, products: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """The dashboard's figures for every combination of its month, product group and state filters.

    Distinct companies and medians can't be added up from smaller figures, so
    each combination gets its own. ``all_months``, ``all_groups`` and
    ``all_states`` are true where a filter is not set; its column is then NULL,
    which elsewhere is a value like others. The fact is counted by delay and by
    company first; only these counts are repeated for the eight kinds of total.
    """
    groups = sized_broadcast(products.select("product_key", "product_group"), max_rows)
    rows = fact.join(groups, "product_key", "left").withColumn("month_start_date", month_start("received_date"))
    keys = list(FILTERS.values())
    by_delay = rows.groupBy(*keys, "days_to_company").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_timely").alias("timely"), F.count_if("got_relief").alias("relief"))
    flags = [F.grouping(column).cast("boolean").alias(flag) for flag, column in FILTERS.items()]
    figures = by_delay.cube(*keys).agg(
        *flags, F.sum("n").alias("complaint_count"), (F.sum("timely") / F.sum("n")).alias("timely_response_rate"),
        (F.sum("relief") / F.sum("n")).alias("relief_rate"),
        F.percentile("days_to_company", F.lit(0.5), F.col("n")).alias("median_days_to_company"))
    companies = rows.where(F.col("company_key").isNotNull()).select(*keys, "company_key").distinct().cube(*keys).agg(
        *flags, F.count_distinct("company_key").alias("company_count"))
    f, c = figures.alias("f"), companies.alias("c")
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}")) for k in (*FILTERS, *keys)]
    return f.join(c, same, "left").select(
        *[f"f.{k}" for k in (*FILTERS, *keys)], "f.complaint_count",
        F.coalesce("c.company_count", F.lit(0)).cast("long").alias("company_count"),
        "f.timely_response_rate", "f.relief_rate", "f.median_days_to_company")


def complaint_surges(fact: DataFrame, companies: DataFrame, first_day: dt.date, last_day: dt.date,
                     weeks: int = 12, least_score: float = 3.0, max_rows: int = 2_000_000) -> DataFrame:
    """Weeks in which a company drew far more complaints than in the ``weeks`` before.

    Weeks begin on Monday. Those judged lie wholly within the two days and have
    ``weeks`` whole weeks between ``first_day`` and themselves. The expected
    count is the mean of the weeks before, in which absent weeks count as 0; the
    score is the excess over it, divided by the root of the expected count plus
    one. A row depends only on its company's complaints up to its week.
    """
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    first = monday(first_day + dt.timedelta(days=6)) + dt.timedelta(weeks=weeks)
    last = monday(last_day + dt.timedelta(days=1)) - dt.timedelta(weeks=1)
    week = F.trunc("received_date", "week")
    weekly = fact.where(F.col("company_key").isNotNull()).groupBy("company_key", week.alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("complaint_count"))
    before = Window.partitionBy("company_key").orderBy(F.unix_date("week_start_date").cast("long")).rangeBetween(-7 * weeks, -1)
    expected = F.coalesce(F.sum("complaint_count").over(before), F.lit(0)) / F.lit(float(weeks))
    scored = weekly.withColumn("expected_count", expected).withColumn(
        "surge_score", (F.col("complaint_count") - F.col("expected_count")) / F.sqrt(F.col("expected_count") + 1))
    found = scored.where((F.col("surge_score") >= least_score) & F.col("week_start_date").between(F.lit(first), F.lit(last)))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    return found.join(names, "company_key").select(
        "company_name", "week_start_date", "complaint_count", "expected_count", "surge_score")
