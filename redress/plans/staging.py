"""Staging: the cleaned, typed complaint rows and what derives from them row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.config import BuildConfig
from redress.functions import clean_text, days_between, normalize_state, utc_date

# Export columns cleaned by trimming spaces and blanking empties, with their
# staging names, in staging order.
_TEXT_COLUMNS = [
    ("product", "product"),
    ("sub_product", "sub_product"),
    ("issue", "issue"),
    ("sub_issue", "sub_issue"),
    ("tags", "tags"),
    ("company", "company_name_raw"),
]

# The seven submission channels the export documents.
ACCEPTED_CHANNELS = ["Web", "Phone", "Referral", "Postal mail", "Fax", "Email", "Web Referral"]

# Responses that count as relief for the consumer.
RELIEF_RESPONSES = ["Closed with monetary relief", "Closed with non-monetary relief"]

# The six response buckets, in report column order.
RESPONSE_BUCKETS = ["explanation_only", "in_progress", "nonmonetary_relief",
                    "monetary_relief", "other", "no_response"]

STAGING_COLUMNS = [
    "complaint_id", "received_date", "sent_to_company_date", "product", "sub_product",
    "issue", "sub_issue", "tags", "company_name_raw", "state_code", "zip_code",
    "submission_channel", "company_response", "company_public_response",
    "is_timely_response", "loaded_at",
]


def _optional(raw: DataFrame, name: str) -> Column:
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


def received_since(raw: DataFrame, day) -> DataFrame:
    """Raw rows whose UTC receipt date is on or after ``day``.

    Stated on the raw timestamp (``date_received >= day 00:00 UTC``, which is
    equivalent) so the Parquet reader can skip row groups and files.
    """
    import datetime as dt
    from redress.config import UTC
    since = dt.datetime.combine(day, dt.time(0), UTC)
    return raw.where(F.col("date_received") >= F.lit(since))


def stage_complaints(raw: DataFrame, cfg: BuildConfig, since=None) -> DataFrame:
    """Clean raw rows into staging.

    Keeps rows with an id received at or after the start date (00:00 UTC);
    repeats stay. Text is trimmed of space characters with empties made NULL,
    the state is normalised to a code, dates are UTC calendar dates, and the
    timely answer is kept as delivered. With ``cfg.lookback_days`` set, only
    the trailing window before ``cfg.as_of`` is kept (the development target);
    ``since`` keeps only rows received on or after that date. Both windows are
    applied to the raw timestamp so they reach the scan. One filter and one
    projection: no shuffle.
    """
    if cfg.lookback_days:
        raw = received_since(raw, cfg.days_before_as_of(cfg.lookback_days))
    if since is not None:
        raw = received_since(raw, since)
    kept = raw.where(F.col("complaint_id").isNotNull()
                     & (F.col("date_received") >= F.lit(cfg.start_ts)))
    cols = [
        F.col("complaint_id").cast("string").alias("complaint_id"),
        utc_date("date_received").alias("received_date"),
        utc_date("date_sent_to_company").alias("sent_to_company_date"),
    ]
    cols += [clean_text(_optional(raw, src)).alias(dst) for src, dst in _TEXT_COLUMNS]
    cols += [
        normalize_state("state").alias("state_code"),
        clean_text("zip_code").alias("zip_code"),
        clean_text("submitted_via").alias("submission_channel"),
        clean_text("company_response_to_consumer").alias("company_response"),
        clean_text(_optional(raw, "company_public_response")).alias("company_public_response"),
        F.col("timely_response").cast("string").alias("is_timely_response"),
        F.col("_loaded_at").alias("loaded_at"),
    ]
    return kept.select(*cols)


def response_bucket(response: Column) -> Column:
    """First match wins; never NULL."""
    return (F.when(response.isNull(), F.lit("no_response"))
            .when(response.startswith("Closed with monetary"), F.lit("monetary_relief"))
            .when(response.startswith("Closed with non-monetary"), F.lit("nonmonetary_relief"))
            .when(response.startswith("Closed with explanation"), F.lit("explanation_only"))
            .when(response == "In progress", F.lit("in_progress"))
            .otherwise(F.lit("other")))


def flag_columns() -> dict[str, Column]:
    """The outcome columns derived from one staged row.

    ``is_timely`` is exact equality with ``Yes`` and ``got_relief`` exact
    membership in the relief responses; both are NULL for NULL input. The
    bucket is not derived from the flag: a partial monetary relief is a
    monetary bucket without the flag.
    """
    response = F.col("company_response")
    return {
        "is_timely": F.col("is_timely_response") == F.lit("Yes"),
        "got_relief": response.isin(*RELIEF_RESPONSES),
        "response_bucket": response_bucket(response),
        "days_to_company": days_between("received_date", "sent_to_company_date"),
    }


def response_flags(staged: DataFrame) -> DataFrame:
    """One row per staged row with its timeliness, relief, bucket and forwarding delay."""
    flags = flag_columns()
    return staged.select(
        "complaint_id", "received_date", "sent_to_company_date", "company_response",
        flags["is_timely"].alias("is_timely"),
        flags["got_relief"].alias("got_relief"),
        flags["response_bucket"].alias("response_bucket"),
        flags["days_to_company"].alias("days_to_company"))


def canonical_names(staged: DataFrame, overrides: DataFrame, max_rows: int | None,
                    override_rows: int | None = None) -> DataFrame:
    """Map each distinct raw company name to its display name.

    Overrides match ignoring case (one hop, no trimming of the override); an
    unmatched name keeps its spelling. Names are made distinct before the
    override lookup, so the join sees each spelling once.
    """
    from redress.operators import lookup_join

    names = (staged.where(F.col("company_name_raw").isNotNull())
             .select("company_name_raw").distinct())
    ov = overrides.select(F.upper("variant_name").alias("_variant_upper"), "canonical_name")
    joined = lookup_join(names, ov, F.upper(names["company_name_raw"]) == ov["_variant_upper"],
                         "left", max_rows, override_rows)
    return (joined.select("company_name_raw",
                          F.coalesce("canonical_name", "company_name_raw").alias("company_name"))
            .distinct())
