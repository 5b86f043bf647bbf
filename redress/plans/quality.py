"""Data-quality reports over the raw table, lookups, staging, star and aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.config import UTC, BuildConfig
from redress.functions import strip_spaces
from redress.operators import checks as ck
from redress.operators import materialize, rows_to_checks, sized_broadcast
from redress.plans.staging import ACCEPTED_CHANNELS, RESPONSE_BUCKETS

# Accepted values of the jurisdiction lookup.
CENSUS_REGIONS = ["Northeast", "Midwest", "South", "West"]
JURISDICTION_TYPES = ["state", "district", "territory", "freely_associated_state", "military"]

FACT_NOT_NULL = ["complaint_id", "received_date", "company_key", "product_key",
                 "submission_channel", "response_bucket", "is_timely", "got_relief"]


def _ordered(results: DataFrame, checks: list[ck.Check]) -> DataFrame:
    order = F.create_map(*[x for i, c in enumerate(checks) for x in (F.lit(c.name), F.lit(i))])
    return results.orderBy(order[F.col("check")]).select("check", "failures", "status")


def staging_checks(export: DataFrame, staged: DataFrame) -> DataFrame:
    """Raw id key, staged id key, receipt date present, accepted channels: six rows."""
    checks = [
        ck.not_null("raw", "complaint_id", name="raw_id_not_null"),
        ck.unique("raw", "complaint_id", name="raw_id_unique"),
        ck.not_null("staging", "complaint_id", name="staging_id_not_null"),
        ck.unique("staging", "complaint_id", name="staging_id_unique"),
        ck.not_null("staging", "received_date", name="received_date_not_null"),
        ck.accepted("staging", "submission_channel", ACCEPTED_CHANNELS, name="channel_accepted"),
    ]
    return _ordered(ck.run_checks({"raw": export, "staging": staged}, checks), checks)


def lookup_checks_list() -> list[ck.Check]:
    return [
        ck.unique("product_groups", "product", name="product_unique"),
        ck.not_null("product_groups", "product", name="product_not_null"),
        ck.not_null("product_groups", "product_group", name="product_group_not_null"),
        ck.unique("state_population", "state_code", name="state_code_unique"),
        ck.not_null("state_population", "state_code", name="state_code_not_null"),
        ck.not_null("state_population", "state_name", name="state_name_not_null"),
        ck.not_null("state_population", "jurisdiction_type", name="jurisdiction_type_not_null"),
        ck.accepted("state_population", "census_region", CENSUS_REGIONS,
                    name="census_region_accepted"),
        ck.accepted("state_population", "jurisdiction_type", JURISDICTION_TYPES,
                    name="jurisdiction_type_accepted"),
        ck.not_null("name_overrides", "variant_name", name="variant_name_not_null"),
        ck.not_null("name_overrides", "canonical_name", name="canonical_name_not_null"),
        ck.Check("name_overrides", "variant_upper_unique", "unique", ("variant_name",),
                 expression=lambda: F.upper(F.col("variant_name"))),
        ck.relationship("name_overrides", "variant_name", "staging", "company_name_raw",
                        name="variant_in_staging"),
    ]


def lookup_table_checks(product_groups: DataFrame, states: DataFrame, overrides: DataFrame,
                        company_spellings: DataFrame) -> DataFrame:
    """Keys, required and accepted values of the three lookups: thirteen rows."""
    checks = lookup_checks_list()
    tables = {"product_groups": product_groups, "state_population": states,
              "name_overrides": overrides, "staging": company_spellings}
    return _ordered(ck.run_checks(tables, checks), checks)


def aggregate_grain_checks(scorecard: DataFrame, trends: DataFrame,
                           summary: DataFrame) -> DataFrame:
    """Grain and required columns of the three reporting tables: six rows."""
    checks = [
        ck.unique("scorecard", "company_key", name="scorecard_key_unique"),
        ck.not_null("scorecard", "complaint_count", "timely_response_rate", "relief_rate",
                    name="scorecard_rates_not_null"),
        ck.unique_combination("trends", "month_start_date", "product_group",
                              name="trends_grain_unique"),
        ck.not_null("trends", "product_group", "display_order", name="trends_group_not_null"),
        ck.unique_combination("state", "state_code", "product_group", name="state_grain_unique"),
        ck.not_null("state", "product_group", "display_order", name="state_group_not_null"),
    ]
    tables = {"scorecard": scorecard, "trends": trends, "state": summary}
    return _ordered(ck.run_checks(tables, checks), checks)


def fact_null_counts(fact: DataFrame) -> DataFrame:
    """NULLs in each fact column declared not-null: eight rows, one aggregate."""
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_NOT_NULL])
    return (rows_to_checks(counts, "column_name")
            .withColumnRenamed("failures", "null_count"))


def fact_orphans(fact: DataFrame, companies: DataFrame, products: DataFrame,
                 states: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact key values with no parent row, per relationship, with their row counts.

    The fact is reduced to (relationship, value) counts in one pass first, so
    only distinct key values meet the dimensions.
    """
    keyed = fact.select(F.explode(F.array(
        F.struct(F.lit("company_key").alias("relationship"), F.col("company_key").alias("key_value")),
        F.struct(F.lit("product_key").alias("relationship"), F.col("product_key").alias("key_value")),
        F.struct(F.lit("state_code").alias("relationship"), F.col("state_code").alias("key_value")),
        F.struct(F.lit("received_date").alias("relationship"),
                 F.date_format("received_date", "yyyy-MM-dd").alias("key_value")),
    )).alias("k")).select("k.*").where(F.col("key_value").isNotNull())
    counted = keyed.groupBy("relationship", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    parents = (companies.select(F.lit("company_key").alias("relationship"),
                                F.col("company_key").alias("key_value"))
               .unionByName(products.select(F.lit("product_key").alias("relationship"),
                                            F.col("product_key").alias("key_value")))
               .unionByName(states.select(F.lit("state_code").alias("relationship"),
                                          F.col("state_code").alias("key_value")))
               .unionByName(dates.select(F.lit("received_date").alias("relationship"),
                                         F.date_format("date_day", "yyyy-MM-dd").alias("key_value"))))
    return counted.join(parents.distinct(), ["relationship", "key_value"], "left_anti")


def row_parity(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staging and fact row counts and their difference, in one row."""
    tagged = (staged.select(F.lit(True).alias("_staging"))
              .unionByName(fact.select(F.lit(False).alias("_staging"))))
    counts = tagged.agg(F.count_if(F.col("_staging")).alias("staging_rows"),
                        F.count_if(~F.col("_staging")).alias("fact_rows"))
    diff = F.col("fact_rows") - F.col("staging_rows")
    return counts.select("staging_rows", "fact_rows", diff.alias("difference"),
                         (diff == 0).alias("passed"))


def bucket_sum_check(summary: DataFrame) -> DataFrame:
    """State summary rows whose bucket counts do not add up to the complaint count."""
    total = None
    for b in RESPONSE_BUCKETS:
        c = F.col(f"{b}_count")
        total = c if total is None else total + c
    out = summary.select("state_code", "product_group", "complaint_count",
                         total.cast("long").alias("bucket_sum"))
    return out.where(~F.col("complaint_count").eqNullSafe(F.col("bucket_sum"))
                     | F.col("bucket_sum").isNull())


def channel_violations(staged: DataFrame) -> DataFrame:
    """Non-NULL channels outside the accepted seven, with their row counts."""
    channel = F.col("submission_channel")
    return (staged.where(channel.isNotNull() & ~channel.isin(*ACCEPTED_CHANNELS))
            .groupBy("submission_channel").agg(F.count(F.lit(1)).alias("rows")))


def override_collisions(overrides: DataFrame) -> DataFrame:
    """Upper-cased override variants shared by two or more rows."""
    return (overrides.where(F.col("variant_name").isNotNull())
            .groupBy(F.upper("variant_name").alias("variant_upper"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("canonical_name").alias("targets"))
            .where(F.col("rows") >= 2))


def override_unmatched(overrides: DataFrame, company_spellings: DataFrame,
                       max_rows: int = 2_000_000) -> DataFrame:
    """Overrides whose variant equals no staged spelling exactly.

    The spellings are semi-joined against the (broadcast) overrides first, so
    only matched variants come back for the anti join.
    """
    variants = sized_broadcast(overrides.select(F.col("variant_name").alias("company_name_raw")),
                               max_rows)
    matched = company_spellings.select("company_name_raw").join(variants, "company_name_raw",
                                                                "left_semi").distinct()
    return (overrides.join(matched, overrides["variant_name"] == matched["company_name_raw"],
                           "left_anti")
            .select("variant_name", "canonical_name"))


def raw_duplicate_ids(export: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Ids delivered more than once, with how many distinct versions their copies hold.

    Repeated ids are found from an id-only aggregate first; only the rows of
    those ids are then compared on all columns (NULL equal to NULL), so the
    full rows of the export are never shuffled.
    """
    repeated = materialize(
        export.where(F.col("complaint_id").isNotNull()).groupBy("complaint_id")
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
    ids = sized_broadcast(repeated.select("complaint_id"), max_rows)
    copies = export.join(ids, "complaint_id", "left_semi")
    versions = (copies.groupBy(*export.columns).agg(F.lit(1).alias("_v"))
                .groupBy("complaint_id").agg(F.count(F.lit(1)).alias("distinct_versions")))
    return repeated.join(versions, "complaint_id").select(
        "complaint_id", "occurrences", "distinct_versions")


def staging_drop_report(export: DataFrame, cfg: BuildConfig) -> DataFrame:
    """How many raw rows staging keeps and how many each filter drops: three rows."""
    has_id = F.col("complaint_id").isNotNull()
    in_range = F.coalesce(F.col("date_received") >= F.lit(cfg.start_ts), F.lit(False))
    counts = export.agg(F.count_if(~has_id).alias("null_id"),
                        F.count_if(has_id & ~in_range).alias("before_start"),
                        F.count_if(has_id & in_range).alias("kept"))
    return counts.unpivot([], ["null_id", "before_start", "kept"], "reason", "row_count")


def export_profile(export: DataFrame, text_columns: list[str] | None = None,
                   digest_columns: tuple[str, ...] = ("consumer_complaint_narrative",)
                   ) -> DataFrame:
    """Per export column: rows, NULLs, blanks, padded values and distinct values.

    NULL, blank and padded counts for every column come from one aggregate.
    Distinct values are counted from (column, value) pairs aggregated
    map-side first; long free-text columns (``digest_columns``) are counted by
    their SHA-256 digest, which keeps whole texts distinct (a collision is
    beyond any realistic data size) while shuffling 32 bytes instead of the text.
    """
    fields = export.schema.fields
    if text_columns is None:
        text_columns = [f.name for f in fields if f.dataType.simpleString() == "string"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n|{f.name}"))
        if f.name in text_columns:
            trimmed = strip_spaces(c)
            aggs.append(F.count_if(trimmed == "").alias(f"b|{f.name}"))
            aggs.append(F.count_if((trimmed != c) & (trimmed != "")).alias(f"p|{f.name}"))
    counts = export.agg(*aggs)
    per_column = counts.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col("_rows").alias("row_count"),
                 F.col(f"`n|{f.name}`").alias("null_count"),
                 (F.col(f"`b|{f.name}`") if f.name in text_columns else F.lit(0))
                 .cast("long").alias("blank_count"),
                 (F.col(f"`p|{f.name}`") if f.name in text_columns else F.lit(0))
                 .cast("long").alias("padded_count"))
        for f in fields])).alias("s")).select("s.*")

    def value_key(name: str, kind: str):
        c = F.col(name)
        if name in digest_columns:
            return F.sha2(c, 256)
        if kind == "timestamp":
            return F.unix_micros(c).cast("string")
        return c.cast("string")

    stacked = export.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 value_key(f.name, f.dataType.simpleString()).alias("value"))
        for f in fields])).alias("s")).select("s.*").where(F.col("value").isNotNull())
    distinct = (stacked.groupBy("column_name", "value").agg(F.lit(1).alias("_v"))
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (per_column.join(distinct, "column_name", "left")
            .select("column_name", "row_count", "null_count", "blank_count", "padded_count",
                    F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")))


def freshness_cutoff(now: dt.datetime, lookback_days: int = 400) -> dt.datetime:
    day = (now.astimezone(UTC) - dt.timedelta(days=lookback_days)).date()
    return dt.datetime.combine(day, dt.time(0), UTC)


def source_freshness(raw: DataFrame, now: dt.datetime, warn_hours: float = 26.0,
                     error_hours: float = 72.0, lookback_days: int = 400) -> DataFrame:
    """Grade the newest load stamp among recently received rows: pass, warn or error."""
    recent = raw.where(F.col("date_received") >= F.lit(freshness_cutoff(now, lookback_days)))
    newest = recent.agg(F.max("_loaded_at").alias("newest_loaded_at"))
    age = ((F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("newest_loaded_at"))
           / F.lit(3_600_000_000.0))
    graded = newest.withColumn("age_hours", age)
    status = (F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours),
                     F.lit("error"))
              .when(F.col("age_hours") > warn_hours, F.lit("warn"))
              .otherwise(F.lit("pass")))
    return graded.select("newest_loaded_at", "age_hours", status.alias("status"))


def freshness_history(loads: DataFrame, first_day: dt.date, last_day: dt.date, warn_hours: float = 26.0,
                      error_hours: float = 72.0, lookback_days: int = 400) -> DataFrame:
    """How stale the stored complaints were at 00:00 UTC of each day, from the stamps of their loads.

    ``loads`` has ``_loaded_at`` and ``date_received`` of every stored row. A
    day looks at rows loaded by then and received within ``lookback_days``
    before; the newest stamp among them gives the grade, and a day without any
    is an error. Every load is reduced to its newest receipt first, which says
    until when it counts; it then goes to the days for which it does.
    """
    day_us = 86_400_000_000
    received = F.floor(F.max(F.unix_micros("date_received")) / F.lit(day_us)).cast("int")
    loaded = loads.where(F.col("_loaded_at").isNotNull()).groupBy("_loaded_at").agg(received.alias("received"))
    number = lambda day: (day - dt.date(1970, 1, 1)).days
    start = F.greatest(F.ceil(F.unix_micros("_loaded_at") / F.lit(day_us)).cast("int"), F.lit(number(first_day)))
    end = F.least(F.col("received") + lookback_days, F.lit(number(last_day)))
    counts = loaded.select("_loaded_at", F.explode(F.when(start <= end, F.sequence(start, end))).alias("day"))
    days = loads.sparkSession.range(number(first_day), number(last_day) + 1).select(
        F.lit(None).cast("timestamp").alias("_loaded_at"), F.col("id").cast("int").alias("day"))
    newest = counts.unionByName(days).groupBy("day").agg(F.max("_loaded_at").alias("newest_loaded_at"))
    graded_us = F.col("day").cast("long") * F.lit(day_us)
    age = (graded_us - F.unix_micros("newest_loaded_at")) / F.lit(3_600_000_000.0)
    status = (F.when(age.isNull() | (age > error_hours), F.lit("error"))
              .when(age > warn_hours, F.lit("warn")).otherwise(F.lit("pass")))
    return newest.select(F.timestamp_micros(graded_us).alias("graded_at"), "newest_loaded_at", age.alias("age_hours"),
                         status.alias("status"))


def declared_checks(enable_expensive: bool = True) -> list[ck.Check]:
    """Every declared check of the warehouse, by table."""
    c: list[ck.Check] = []
    c += ck.key("raw", "complaint_id")
    c += ck.key("staging", "complaint_id")
    c += [ck.not_null("staging", "received_date"),
          ck.accepted("staging", "submission_channel", ACCEPTED_CHANNELS)]
    c += ck.key("response_flags", "complaint_id")
    c += ck.key("canonical_names", "company_name_raw")
    c += [ck.not_null("canonical_names", "company_name")]
    c += ck.key("date_spine", "date_day")
    c += ck.key("dim_company", "company_key") + ck.key("dim_company", "company_name")
    c += [ck.not_null("dim_company", "name_variant_count")]
    c += ck.key("dim_date", "date_day")
    c += [ck.not_null("dim_date", "year_month"), ck.not_null("dim_date", "is_weekend")]
    c += [ck.unique_combination("dim_product", "product", "sub_product")]
    c += ck.key("dim_product", "product_key")
    c += [ck.not_null("dim_product", x) for x in ("product", "product_group", "display_order")]
    c += ck.key("dim_state", "state_code")
    c += [ck.not_null("dim_state", x)
          for x in ("state_name", "jurisdiction_type", "is_unpopulated")]
    c += ck.key("fct_complaints", "complaint_id")
    c += [ck.not_null("fct_complaints", x) for x in FACT_NOT_NULL if x != "complaint_id"]
    c += [ck.relationship("fct_complaints", "company_key", "dim_company", "company_key"),
          ck.relationship("fct_complaints", "product_key", "dim_product", "product_key"),
          ck.relationship("fct_complaints", "state_code", "dim_state", "state_code"),
          ck.relationship("fct_complaints", "received_date", "dim_date", "date_day"),
          ck.accepted("fct_complaints", "response_bucket", RESPONSE_BUCKETS)]
    c += [ck.unique_combination("agg_complaint_trends_monthly", "month_start_date",
                                "product_group")]
    c += [ck.not_null("agg_complaint_trends_monthly", x)
          for x in ("month_start_date", "year_month", "product_group", "display_order",
                    "complaint_count")]
    c += ck.key("agg_company_scorecard", "company_key")
    c += [ck.not_null("agg_company_scorecard", x)
          for x in ("company_name", "complaint_count", "timely_response_rate", "relief_rate")]
    c += [dataclasses_replace(ck.unique_combination("agg_state_summary", "state_code",
                                                    "product_group"), enable_expensive)]
    c += [ck.not_null("agg_state_summary", x)
          for x in ("state_code", "state_name", "jurisdiction_type", "product_group",
                    "display_order", "complaint_count")
          + tuple(f"{b}_count" for b in RESPONSE_BUCKETS)]
    c += ck.key("product_groups", "product") + [ck.not_null("product_groups", "product_group")]
    c += ck.key("state_population", "state_code")
    c += [ck.not_null("state_population", "state_name"),
          ck.not_null("state_population", "jurisdiction_type"),
          ck.accepted("state_population", "census_region", CENSUS_REGIONS),
          ck.accepted("state_population", "jurisdiction_type", JURISDICTION_TYPES)]
    c += [ck.not_null("name_overrides", "variant_name"),
          ck.not_null("name_overrides", "canonical_name"),
          ck.relationship("name_overrides", "variant_name", "staging", "company_name_raw"),
          ck.Check("name_overrides", "variant_name_upper_unique", "unique", ("variant_name",),
                   expression=lambda: F.upper(F.col("variant_name")))]
    return c


def dataclasses_replace(check: ck.Check, enabled: bool) -> ck.Check:
    import dataclasses
    return dataclasses.replace(check, enabled=enabled)


def check_suite(tables: dict[str, DataFrame], enable_expensive: bool = True) -> DataFrame:
    """Run every declared check; one row (table_name, check, failures, status) per check."""
    return ck.run_checks(tables, declared_checks(enable_expensive))


def with_subjects(results: DataFrame, checks: list[ck.Check]) -> DataFrame:
    """Check results with what each looks at: ``check_type`` and ``column_name`` (several joined by commas)."""
    types = {"accepted": "accepted_values", "relationship": "relationships"}
    rows = [(c.table, c.name, types.get(c.kind, c.kind), ",".join(c.columns)) for c in checks]
    subjects = results.sparkSession.createDataFrame(
        rows, "table_name string, check string, check_type string, column_name string")
    return results.join(F.broadcast(subjects), ["table_name", "check"])
