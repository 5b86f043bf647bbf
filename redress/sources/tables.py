"""Named input tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The complaint export, by its own column names, in export order.
EXPORT_COLUMNS = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("date_received", T.TimestampType()),
    T.StructField("product", T.StringType()),
    T.StructField("sub_product", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("sub_issue", T.StringType()),
    T.StructField("consumer_complaint_narrative", T.StringType()),
    T.StructField("company_public_response", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("consumer_consent_provided", T.StringType()),
    T.StructField("submitted_via", T.StringType()),
    T.StructField("date_sent_to_company", T.TimestampType()),
    T.StructField("company_response_to_consumer", T.StringType()),
    T.StructField("timely_response", T.StringType()),
    T.StructField("consumer_disputed", T.StringType()),
])

# Later exports of complaints whose status changed.
REVISION_COLUMNS = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("date_received", T.TimestampType()),
    T.StructField("product", T.StringType()),
    T.StructField("sub_product", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("submitted_via", T.StringType()),
    T.StructField("date_sent_to_company", T.TimestampType()),
    T.StructField("company_response_to_consumer", T.StringType()),
    T.StructField("timely_response", T.StringType()),
])

# The three hand-kept lookup tables, with pinned column types.
LOOKUP_SCHEMAS = {
    "product_groups": T.StructType([
        T.StructField("product", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("display_order", T.IntegerType()),
    ]),
    "state_population": T.StructType([
        T.StructField("state_code", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("census_region", T.StringType()),
        T.StructField("jurisdiction_type", T.StringType()),
        T.StructField("population", T.IntegerType()),
    ]),
    "name_overrides": T.StructType([
        T.StructField("variant_name", T.StringType()),
        T.StructField("canonical_name", T.StringType()),
    ]),
}


def select_schema(df: DataFrame, schema: T.StructType, *, required: bool = True) -> DataFrame:
    """Select the schema's columns by name and cast them, ignoring extra columns."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif required:
            raise ValueError(f"column {field.name!r} is missing from the input")
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _timely_as_text(df: DataFrame) -> DataFrame:
    """Some exports type the timely column as boolean; keep it as Yes/No text."""
    if "timely_response" in df.columns and \
            isinstance(df.schema["timely_response"].dataType, T.BooleanType):
        c = F.col("timely_response")
        df = df.withColumn("timely_response",
                           F.when(c, F.lit("Yes")).when(~c, F.lit("No")))
    return df


def read_lookup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup table (Parquet or CSV with a header) with pinned column types.

    Blank CSV cells are NULL; codes such as ``NA`` stay text.
    """
    schema = LOOKUP_SCHEMAS[name]
    if path.endswith(".csv"):
        df = (spark.read.schema(schema).option("header", True)
              .option("mode", "FAILFAST").csv(path))
        return df
    return select_schema(spark.read.parquet(path), schema)


class Sources:
    """The input tables of one run, read from a folder of Parquet files.

    ``folder/<name>.parquet`` for the complaint export, revision exports and
    the three lookup tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def export(self) -> DataFrame:
        """The complaint export by column name, extra columns ignored."""
        df = _timely_as_text(self.spark.read.parquet(self.path("complaint_export")))
        return select_schema(df, EXPORT_COLUMNS)

    def revisions(self) -> DataFrame:
        df = _timely_as_text(self.spark.read.parquet(self.path("complaint_revisions")))
        return select_schema(df, REVISION_COLUMNS)

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.path(name), name)

    def product_groups(self) -> DataFrame:
        return self.lookup("product_groups")

    def state_population(self) -> DataFrame:
        return self.lookup("state_population")

    def name_overrides(self) -> DataFrame:
        return self.lookup("name_overrides")
