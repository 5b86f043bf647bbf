"""Reconciling the star schema with the raw rows it replaced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.config import UTC
from redress.functions import clean_text, percent_of, sum_where
from redress.operators import sized_broadcast
from redress.plans.staging import RELIEF_RESPONSES



def _raw_timely():
    return F.col("timely_response") == F.lit("Yes")


def _raw_relief():
    return F.col("company_response_to_consumer").isin(*RELIEF_RESPONSES)


def legacy_scorecard(raw: DataFrame, as_of: dt.date, products: list[str],
                     days: int = 90) -> DataFrame:
    """The one-query scorecard straight from uncleaned raw rows.

    Rows received at or after ``as_of - days`` 00:00 UTC whose product is
    exactly one of ``products``; one row per raw company string; counts and
    percentages to one decimal, sorted by complaints.
    """
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(0), UTC)
    rows = raw.where((F.col("date_received") >= F.lit(since)) & F.col("product").isin(*products))
    counted = rows.groupBy("company").agg(
        F.count(F.lit(1)).alias("complaints"),
        sum_where(_raw_timely()).alias("timely_ct"),
        sum_where(_raw_relief()).alias("relief_ct"))
    return (counted.select("company", "complaints", "timely_ct", "relief_ct",
                           percent_of("timely_ct", "complaints").alias("timely_pct"),
                           percent_of("relief_ct", "complaints").alias("relief_pct"))
            .orderBy(F.desc("complaints"), F.asc("company")))


def _legacy_rows(raw: DataFrame, window_start: dt.date, products: list[str]) -> DataFrame:
    # the UTC-date window, stated on the raw timestamp so it reaches the scan
    since = dt.datetime.combine(window_start, dt.time(0), UTC)
    return raw.where((F.col("date_received") >= F.lit(since)) & F.col("product").isin(*products))


def _star_rows(fact: DataFrame, products_dim: DataFrame, window_start: dt.date,
               products: list[str], max_rows: int) -> DataFrame:
    dim = sized_broadcast(products_dim.select("product_key", "product"), max_rows)
    return (fact.where(F.col("received_date") >= F.lit(window_start))
            .join(dim, "product_key").where(F.col("product").isin(*products)))


def audit_reconcile(raw: DataFrame, fact: DataFrame, products_dim: DataFrame,
                    window_start: dt.date, products: list[str],
                    max_rows: int = 2_000_000) -> DataFrame:
    """Totals from raw rows and from the star over the same window: two rows.

    Complaints, timely and relief totals must agree; companies may fall by the
    number of name merges. Sums stay NULL on an empty window.
    """
    legacy = _legacy_rows(raw, window_start, products).agg(
        F.count_distinct("company").alias("companies"),
        F.count(F.lit(1)).alias("complaints"),
        sum_where(_raw_timely()).alias("timely_ct"),
        sum_where(_raw_relief()).alias("relief_ct"))
    star = _star_rows(fact, products_dim, window_start, products, max_rows).agg(
        F.count_distinct("company_key").alias("companies"),
        F.count(F.lit(1)).alias("complaints"),
        sum_where(F.col("is_timely")).alias("timely_ct"),
        sum_where(F.col("got_relief")).alias("relief_ct"))
    return (legacy.select(F.lit("legacy_monolith").alias("source"), "*")
            .unionByName(star.select(F.lit("star_schema").alias("source"), "*")))


def audit_by_company(raw: DataFrame, fact: DataFrame, products_dim: DataFrame,
                     companies_by_raw: DataFrame, companies: DataFrame,
                     window_start: dt.date, products: list[str],
                     max_rows: int = 2_000_000) -> DataFrame:
    """Per canonical company, raw-side and star-side counts over the audit window.

    Raw rows are named by trimming their company as staging does and mapping it
    through the canonical names; rows that map to none are left out.
    """
    lookup = sized_broadcast(companies_by_raw.select("company_name_raw", "company_name"),
                             max_rows)
    raw_side = (_legacy_rows(raw, window_start, products)
                .where(F.col("company").isNotNull())
                .withColumn("company_name_raw", clean_text("company"))
                .join(lookup, "company_name_raw")
                .groupBy("company_name").agg(
                    F.count(F.lit(1)).alias("raw_complaints"),
                    F.count_if(_raw_timely()).alias("raw_timely"),
                    F.count_if(_raw_relief()).alias("raw_relief")))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    star_side = (_star_rows(fact, products_dim, window_start, products, max_rows)
                 .where(F.col("company_key").isNotNull())
                 .groupBy("company_key").agg(
                     F.count(F.lit(1)).alias("star_complaints"),
                     F.count_if(F.col("is_timely")).alias("star_timely"),
                     F.count_if(F.col("got_relief")).alias("star_relief"))
                 .join(names, "company_key").drop("company_key"))
    both = raw_side.join(star_side, "company_name", "full")
    counts = ["raw_complaints", "raw_timely", "raw_relief",
              "star_complaints", "star_timely", "star_relief"]
    filled = both.select("company_name",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return filled.withColumn(
        "matches",
        (F.col("raw_complaints") == F.col("star_complaints"))
        & (F.col("raw_timely") == F.col("star_timely"))
        & (F.col("raw_relief") == F.col("star_relief")))
