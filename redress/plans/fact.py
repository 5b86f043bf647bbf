"""The complaint fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.operators import sized_broadcast
from redress.plans.staging import flag_columns

FACT_SCHEMA = T.StructType([
    T.StructField("complaint_id", T.StringType()),
    T.StructField("received_date", T.DateType()),
    T.StructField("company_key", T.StringType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("submission_channel", T.StringType()),
    T.StructField("response_bucket", T.StringType()),
    T.StructField("is_timely", T.BooleanType()),
    T.StructField("got_relief", T.BooleanType()),
    T.StructField("days_to_company", T.LongType()),
])

FACT_COLUMNS = ["complaint_id", "received_date", "company_key", "product_key", "state_code",
                "submission_channel", "response_bucket", "is_timely", "got_relief",
                "days_to_company"]


def fct_complaints(staged: DataFrame, companies_by_raw: DataFrame, products: DataFrame,
                   max_rows: int, extra: tuple[str, ...] = (),
                   company_rows: int | None = None, product_rows: int | None = None) -> DataFrame:
    """One row per staged row with company and product keys and outcome flags.

    The flags are computed in place (no self-join, so repeated ids stay as
    many rows as staging has). Keys come from left lookups against broadcast
    dimensions, so a miss leaves a NULL key and fact rows never shuffle.
    The product match treats a NULL sub-product as equal to NULL.
    ``extra`` carries further staging columns along (for reports);
    ``company_rows`` and ``product_rows`` are known bounds on the two lookups.
    """
    s = staged.alias("s")
    names = sized_broadcast(companies_by_raw.select("company_name_raw", "company_key"),
                            max_rows, company_rows).alias("n")
    prods = sized_broadcast(products.select("product_key", "product", "sub_product"),
                            max_rows, product_rows).alias("p")
    joined = (s.join(names, F.col("s.company_name_raw") == F.col("n.company_name_raw"), "left")
              .join(prods, (F.col("s.product") == F.col("p.product"))
                    & F.col("s.sub_product").eqNullSafe(F.col("p.sub_product")), "left"))
    flags = flag_columns()
    return joined.select(
        F.col("s.complaint_id").alias("complaint_id"),
        F.col("s.received_date").alias("received_date"),
        F.col("n.company_key").alias("company_key"),
        F.col("p.product_key").alias("product_key"),
        F.col("s.state_code").alias("state_code"),
        F.col("s.submission_channel").alias("submission_channel"),
        flags["response_bucket"].alias("response_bucket"),
        flags["is_timely"].alias("is_timely"),
        flags["got_relief"].alias("got_relief"),
        flags["days_to_company"].alias("days_to_company"),
        *[F.col(f"s.{c}").alias(c) for c in extra])
