"""Runnable jobs: each takes a session and the folder holding the input tables.

``folder`` holds ``complaint_export.parquet``, ``complaint_revisions.parquet``
and the three lookup tables. The run parameters below are the warehouse's
defaults; library functions take them as arguments.
Jobs that publish a table write it under ``<checkpoint folder>/redress`` and
return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress import streaming
from redress.config import UTC, BuildConfig, checkpoint_root, run_folder
from redress.operators import materialize
from redress.plans import analytics, audit, backlog, build, dashboard, drift, forecast, quality, reporting, revisions
from redress.plans.staging import response_flags as _response_flags
from redress.plans.warehouse import Warehouse
from redress.sources import Publisher, Sources, raw_from_export, read_export_csv, write_export_csv
from redress.sources import raw as raw_load
from redress.sources.publish import latest_build, read_build, source_id
from redress.sources.tables import EXPORT_COLUMNS

LOG = logging.getLogger(__name__)
CONFIG = BuildConfig()
# The audit compares the three largest products from a pinned window start.
AUDIT_PRODUCTS = ["Credit file or consumer report", "Home mortgage", "Deposit account"]
AUDIT_WINDOW_START = dt.date(2026, 5, 6)
LEGACY_DAYS = 90
DEV_LOOKBACK_DAYS = 90
# Clock of the freshness grade: one day after the load.
FRESHNESS_NOW = dt.datetime(2026, 8, 7, tzinfo=UTC)
# Clock of the open backlog, after the last revision exports.
BACKLOG_AS_OF = dt.date(2026, 10, 15)
# The first day on which revisions can arrive: the one after the export was loaded.
REVISIONS_FROM = dt.date(2026, 8, 7)
TOP_COMPANIES = 15
# The first month whose values are compared with those of a year before.
DRIFT_FROM = dt.date(2021, 1, 1)


def _wh(spark: SparkSession, folder: str, cfg: BuildConfig = CONFIG) -> Warehouse:
    return Warehouse.from_sources(Sources(spark, folder), cfg)


WAREHOUSE_INPUTS = ("complaint_export", "product_groups", "state_population", "name_overrides")


def _root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/redress/warehouse"


def _source(src: Sources, cfg: BuildConfig, *more: str) -> str:
    return source_id(src.spark, [src.path(name) for name in (*WAREHOUSE_INPUTS, *more)], cfg)


def _star(spark: SparkSession, folder: str) -> Warehouse:
    """The published star of the folder's tables. Reports read it; the first one builds it."""
    src = Sources(spark, folder)
    return build.published_star(_root(spark), Warehouse.from_sources(src, CONFIG), _source(src, CONFIG))


def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace table ``name`` in the session's warehouse folder; return it read back."""
    pub = Publisher(spark, _root(spark))
    pub.write(name, df)
    pub.publish()
    return spark.read.parquet(pub.path(name))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return raw_from_export(Sources(spark, folder).export(), CONFIG.loaded_at)


# --- staging and star -------------------------------------------------------

def stage_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staging


def dev_stage_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder, CONFIG.with_(lookback_days=DEV_LOOKBACK_DAYS)).staging


def response_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _response_flags(_wh(spark, folder).staging)


def canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).canonical_names


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_company


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_product


def dim_state(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_state


def fct_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, "fct_complaints", _wh(spark, folder).fact)


# --- reports ----------------------------------------------------------------

def _scorecard(w: Warehouse) -> DataFrame:
    since = w.cfg.days_before_as_of(w.cfg.scorecard_days)
    return reporting.company_scorecard(w.fact_since(since), w.dim_company, w.cfg.as_of,
                                       w.cfg.scorecard_days, w.max_rows)


def _trends(w: Warehouse) -> DataFrame:
    return reporting.monthly_trends(w.fact, w.dim_product, w.cfg.start_date, w.cfg.as_of,
                                    w.max_rows)


def _state_summary(w: Warehouse) -> DataFrame:
    return reporting.state_summary(w.fact, w.dim_product, w.dim_state, w.max_rows)


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, "agg_company_scorecard", _scorecard(_star(spark, folder)))


def adjusted_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's timely answers and reliefs against what is usual for the same products and issues."""
    w = _star(spark, folder)
    return reporting.adjusted_scorecard(w.fact_with("product", "sub_product", "issue"), w.dim_company, w.cfg.as_of,
                                        w.cfg.scorecard_days, w.max_rows)


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, "agg_complaint_trends_monthly", _trends(_star(spark, folder)))


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, "agg_state_summary", _state_summary(_star(spark, folder)))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.top_companies(_scorecard(_star(spark, folder)), TOP_COMPANIES)


def census_region_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.census_region_summary(_state_summary(_star(spark, folder)))


def company_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.company_monthly_counts(w.fact, w.dim_company, w.max_rows)


def product_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.product_pair_summary(w.fact, w.dim_product, w.max_rows)


def channel_monthly_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.channel_monthly_mix(_star(spark, folder).staging)


def issue_top_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.issue_top_by_product(_star(spark, folder).staging)


def days_to_company_by_group(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.days_to_company_by_group(w.fact, w.dim_product, w.max_rows)


def channel_response_lag(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.channel_response_lag(_star(spark, folder).fact)


def yoy_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.yoy_monthly_growth(_trends(_star(spark, folder)))


def rolling_28d_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.rolling_28d_counts(w.fact, w.dim_product, w.cfg.start_date, w.cfg.as_of,
                                        max_rows=w.max_rows)


def group_company_leaders(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    since = w.cfg.days_before_as_of(w.cfg.scorecard_days)
    return reporting.group_company_leaders(w.fact_since(since), w.dim_company, w.dim_product,
                                           w.cfg.as_of, w.cfg.scorecard_days,
                                           max_rows=w.max_rows)


def zip3_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.zip3_summary(_star(spark, folder).staging)


def tag_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.tag_summary(w.fact_with("tags"), w.dim_product, w.max_rows)


def narrative_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.narrative_coverage(Sources(spark, folder).export())


def scorecard_monthly_history(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    first_end = reporting.month_ends(w.cfg.start_date + dt.timedelta(days=w.cfg.scorecard_days),
                                     w.cfg.start_date + dt.timedelta(days=w.cfg.scorecard_days))[0]
    last_end = w.cfg.as_of.replace(day=1) - dt.timedelta(days=1)
    return reporting.scorecard_monthly_history(w.fact, w.dim_company, first_end, last_end,
                                               w.cfg.scorecard_days, w.max_rows)


def state_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.state_month_counts(w.fact, w.dim_state, w.cfg.start_date, w.cfg.as_of)


def response_bucket_monthly(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.response_bucket_monthly(w.fact, w.cfg.start_date, w.cfg.as_of)


def company_response_mix(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    since = w.cfg.days_before_as_of(w.cfg.scorecard_days)
    return reporting.company_response_mix(w.fact_since(since), w.dim_company, w.cfg.as_of,
                                          w.cfg.scorecard_days, w.max_rows)


def forwarding_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.forwarding_anomalies(w.fact, w.dim_company, w.max_rows)


def unmapped_products(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return reporting.unmapped_products(w.staging, w.product_groups, w.max_rows)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures for all combinations of its filters, as a stored table."""
    w = _star(spark, folder)
    return _publish(spark, "agg_dashboard_cube", dashboard.dashboard_cube(w.fact, w.dim_product, w.max_rows))


def complaint_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a company drew far more complaints than in the twelve weeks before."""
    w = _star(spark, folder)
    return dashboard.complaint_surges(w.fact, w.dim_company, w.cfg.start_date, w.cfg.as_of, max_rows=w.max_rows)


# --- audit ------------------------------------------------------------------

def legacy_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return audit.legacy_scorecard(_raw(spark, folder), CONFIG.as_of, AUDIT_PRODUCTS, LEGACY_DAYS)


def audit_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return audit.audit_reconcile(w.raw, w.fact_since(AUDIT_WINDOW_START), w.dim_product,
                                 AUDIT_WINDOW_START, AUDIT_PRODUCTS, w.max_rows)


def audit_by_company(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return audit.audit_by_company(w.raw, w.fact_since(AUDIT_WINDOW_START), w.dim_product,
                                  w.company_lookup, w.dim_company, AUDIT_WINDOW_START,
                                  AUDIT_PRODUCTS, w.max_rows)


# --- checks -----------------------------------------------------------------

def staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return quality.staging_checks(w.raw, w.staging)


def lookup_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return quality.lookup_table_checks(w.product_groups, w.state_population, w.name_overrides,
                                       w.company_spellings)


def aggregate_grain_checks(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return quality.aggregate_grain_checks(_scorecard(w), _trends(w), _state_summary(w))


def fact_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_null_counts(_star(spark, folder).fact)


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return quality.fact_orphans(w.fact, w.dim_company, w.dim_product, w.dim_state, w.dim_date)


def row_parity(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return quality.row_parity(w.staging, w.fact)


def bucket_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bucket_sum_check(_state_summary(_star(spark, folder)))


def channel_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.channel_violations(_star(spark, folder).staging)


def override_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.override_collisions(Sources(spark, folder).name_overrides())


def override_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return quality.override_unmatched(w.name_overrides, w.company_spellings, w.max_rows)


def raw_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_duplicate_ids(Sources(spark, folder).export())


def staging_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.staging_drop_report(Sources(spark, folder).export(), CONFIG)


def export_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.export_profile(Sources(spark, folder).export())


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which the export's coded columns gained, lost or shifted values."""
    return drift.export_drift(_star(spark, folder).staging, DRIFT_FROM)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_freshness(_raw(spark, folder), FRESHNESS_NOW)


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Check the published tables; reporting tables that no build has stored yet are computed from its star."""
    star = _star(spark, folder)
    build_id = latest_build(spark, _root(spark), *build.AGGREGATES, source=_source(Sources(spark, folder), CONFIG))
    if build_id:
        return quality.check_suite(build.checked_tables(star, lambda name: read_build(spark, _root(spark), build_id, name)))
    reports = {"agg_company_scorecard": _scorecard, "agg_complaint_trends_monthly": _trends, "agg_state_summary": _state_summary}
    return quality.check_suite(build.checked_tables(star, lambda name: materialize(reports[name](star))))


def _two_builds(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Ids of the published builds over the export alone and over the records after all revisions."""
    src = Sources(spark, folder)
    before = build.published_build(_root(spark), Warehouse.from_sources(src, CONFIG), _source(src, CONFIG))
    later = CONFIG.with_(as_of=BACKLOG_AS_OF)
    source = _source(src, later, "complaint_revisions")
    after = latest_build(spark, _root(spark), *build.BUILD_TABLES, build.CHECKS, source=source)
    if after is None:
        records = materialize(revisions.merge_revisions(src.export(), src.revisions()))
        w = Warehouse(spark, revisions.as_raw_export(records, later.loaded_at), src.product_groups(),
                      src.state_population(), src.name_overrides(), later)
        after = build.published_build(_root(spark), w, source)
    return before, after


def company_scorecard_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Change of every company's scorecard from the build over the export to the one after all revisions."""
    return build.scorecard_change(*[read_build(spark, _root(spark), b, "agg_company_scorecard")
                                    for b in _two_builds(spark, folder)])


def warehouse_checks_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the two builds passed which declared check."""
    return build.checks_of_builds(spark, _root(spark), list(_two_builds(spark, folder)))


# --- estimates and models ---------------------------------------------------

def approx_monthly_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_monthly_distinct_companies(_star(spark, folder).staging)


def approx_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return analytics.approx_days_quantiles(w.fact, w.dim_product, max_rows=w.max_rows)


def approx_heavy_companies(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return analytics.heavy_companies(w.fact, w.dim_company, 0.01, w.max_rows)


def name_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return analytics.name_variant_groups(w.company_spellings, w.name_overrides)


# Propensity model: trained on rows before the scoring year, scored through as_of.
RELIEF_TRAIN_BEFORE = dt.date(2026, 1, 1)


def relief_propensity(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    return analytics.relief_propensity(w.fact, w.dim_product, RELIEF_TRAIN_BEFORE,
                                       RELIEF_TRAIN_BEFORE, w.cfg.as_of, max_rows=w.max_rows)


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    w = _star(spark, folder)
    last_complete = analytics.add_months(w.cfg.as_of, -1)
    return forecast.volume_forecast(_trends(w), last_complete)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the last twelve complete months, made one to three months ahead."""
    w = _star(spark, folder)
    last_complete = analytics.add_months(w.cfg.as_of, -1)
    return forecast.forecast_backtest(_trends(w), analytics.add_months(last_complete, -11), last_complete)


# --- revisions --------------------------------------------------------------

HISTORY_COLUMNS = ["complaint_id", "company_response", "timely_response", "sent_to_company_at",
                   "state", "valid_from", "valid_to", "is_current"]


def _store_root(spark: SparkSession, purpose: str) -> str:
    return run_folder(spark, purpose)


def merge_revisions(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    store = revisions.ComplaintStore(spark, f"{_store_root(spark, 'records')}")
    store.initialize(src.export())
    store.apply(src.revisions())
    return store.read()


def response_history(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    store = revisions.HistoryStore(spark, _store_root(spark, "history"))
    store.initialize(src.export())
    store.apply(src.revisions())
    left_out = store.conflicts().count()
    if left_out:
        LOG.warning("response history: %d complaints left out, their versions disagree", left_out)
    return store.read().select(*HISTORY_COLUMNS)


def response_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return revisions.response_transition_counts(
        revisions.response_history(src.export(), src.revisions()))


def open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return revisions.open_backlog(revisions.merge_revisions(src.export(), src.revisions()),
                                  BACKLOG_AS_OF)


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    lookups = {"product_groups": src.product_groups(),
               "state_population": src.state_population(),
               "name_overrides": src.name_overrides()}
    refresher = revisions.FactRefresher(spark, _store_root(spark, "fact-refresh"), lookups,
                                        CONFIG)
    refresher.initialize(src.export())
    refresher.refresh(src.revisions())
    return refresher.read()


def revision_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each revision export added to the stored records, changed in them or left as it was."""
    src = Sources(spark, folder)
    store = revisions.LoggedStore(spark, _store_root(spark, "load-log"))
    store.initialize(src.export())
    store.apply(src.revisions())
    return store.load_log()


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return backlog.open_changes(src.export(), src.revisions(), REVISIONS_FROM)


def backlog_burndown(spark: SparkSession, folder: str) -> DataFrame:
    """Open complaints by product on every day since revisions arrive."""
    return backlog.backlog_burndown(_changes(spark, folder), REVISIONS_FROM, BACKLOG_AS_OF)


def time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """How long complaints stay open, by product."""
    return backlog.time_to_close(_changes(spark, folder), BACKLOG_AS_OF)


def load_freshness_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily freshness grades of the stored complaints, whose rows carry the stamps of their loads."""
    src = Sources(spark, folder)
    first = revisions.export_as_versions(src.export()).withColumn("_loaded_at", F.lit(CONFIG.loaded_at).cast("timestamp"))
    later = src.revisions().withColumn("_loaded_at", F.col("exported_at"))
    stored = _publish(spark, "complaint_loads", first.unionByName(later))
    return quality.freshness_history(stored, REVISIONS_FROM, BACKLOG_AS_OF)


# --- loads and streams ------------------------------------------------------

def ingest_export(spark: SparkSession, folder: str) -> DataFrame:
    table, rows = raw_load.ingest_export(spark, Sources(spark, folder).export(), _root(spark),
                                         CONFIG.loaded_at)
    LOG.info("raw export: %d rows loaded", rows)
    return table


# CSV files landed by the round trip, read back in parallel.
CSV_FILES = 4
# Column order of the round trip's result: the narrative last.
CSV_COLUMNS = [f.name for f in EXPORT_COLUMNS.fields
               if f.name != "consumer_complaint_narrative"] + ["consumer_complaint_narrative"]


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'csv')}/complaint_export"
    write_export_csv(Sources(spark, folder).export(), path, CSV_FILES)
    return read_export_csv(spark, path).select(*CSV_COLUMNS)


def stream_ingest(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Give ``base``, the folder of its table and checkpoint, to go on where an earlier run stopped."""
    base = base or run_folder(spark, "stream-ingest")
    query = streaming.start_ingest(spark, folder, f"{base}/raw", f"{base}/_checkpoint")
    query.awaitTermination()
    cols = [f.name for f in EXPORT_COLUMNS.fields if f.name != "consumer_complaint_narrative"]
    return streaming.read_stream_table(spark, f"{base}/raw", cols + ["_loaded_at"])


def stream_daily_counts(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Give ``base``, the folder of its table and checkpoint, to go on where an earlier run stopped."""
    base = base or run_folder(spark, "stream-daily")
    query = streaming.start_daily_counts(spark, folder, f"{base}/counts", f"{base}/_checkpoint",
                                         CONFIG)
    query.awaitTermination()
    return streaming.read_daily_counts(spark, f"{base}/counts")


def stream_revision_upsert(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Give ``base``, the folder of its table and checkpoint, to go on where an earlier run stopped."""
    base = base or run_folder(spark, "stream-upsert")
    store = revisions.ComplaintStore(spark, f"{base}/records")
    store.initialize(Sources(spark, folder).export())
    query = streaming.start_revision_upsert(spark, folder, store, f"{base}/_checkpoint")
    query.awaitTermination()
    return store.read()


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    report, _checks, _build = build.warehouse_build(
        spark, raw_from_export(src.export(), CONFIG.loaded_at), src.product_groups(),
        src.state_population(), src.name_overrides(), _root(spark), CONFIG, source=_source(src, CONFIG))
    return report
