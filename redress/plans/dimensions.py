"""The four dimensions of the complaint star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions import is_weekend, month_start, quarter_start, surrogate_key, year_month
from redress.operators import lookup_join, spine


def dim_company(names: DataFrame) -> DataFrame:
    """One row per canonical company with its key and number of raw spellings."""
    return (names.groupBy("company_name")
            .agg(F.count(F.lit(1)).alias("name_variant_count"))
            .select(surrogate_key("company_name").alias("company_key"),
                    "company_name", "name_variant_count"))


def company_lookup(names: DataFrame, companies: DataFrame) -> DataFrame:
    """Raw spelling -> (canonical name, company key), exactly one row per spelling.

    Should two overrides claim one spelling, the least canonical name wins, so
    the lookup can never multiply fact rows.
    """
    keyed = names.join(companies.select("company_name", "company_key"), "company_name")
    return (keyed.groupBy("company_name_raw")
            .agg(F.min_by(F.struct("company_name", "company_key"), F.col("company_name")).alias("c"))
            .select("company_name_raw", F.col("c.company_name").alias("company_name"),
                    F.col("c.company_key").alias("company_key")))


def dim_product(staged: DataFrame, product_groups: DataFrame, max_rows: int | None,
                group_rows: int | None = None) -> DataFrame:
    """Observed (product, sub-product) pairs with key, display group and order.

    The group comes from the lookup row whose product matches exactly; NULL
    when there is none. A NULL sub-product is a value of its own.
    """
    pairs = (staged.where(F.col("product").isNotNull())
             .select("product", "sub_product").distinct())
    groups = product_groups.select("product", "product_group", "display_order")
    joined = lookup_join(pairs, groups, "product", "left", max_rows, group_rows)
    return joined.select(surrogate_key("product", "sub_product").alias("product_key"),
                         "product", "sub_product", "product_group", "display_order")


def dim_state(state_population: DataFrame) -> DataFrame:
    """Every listed jurisdiction, flagged when its population is unknown (NULL, not 0)."""
    return state_population.select(
        "state_code", "state_name", "census_region", "jurisdiction_type", "population",
        F.col("population").isNull().alias("is_unpopulated"))


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar attributes for every day from ``start`` through ``end``."""
    days = spine(spark, start, end, "date_day")
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).cast("long").alias("year_number"),
        F.month(d).cast("long").alias("month_number"),
        month_start(d).alias("month_start_date"),
        quarter_start(d).alias("quarter_start_date"),
        year_month(d).alias("year_month"),
        is_weekend(d).alias("is_weekend"))
