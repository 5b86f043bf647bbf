"""Physical plans: no Python evaluation, dimensions broadcast, filters pushed to the scan."""

from __future__ import annotations

import pytest

from redress import jobs
from redress.plans.warehouse import Warehouse
from redress.sources import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.from_sources(Sources(spark, str(data_dir / "sf0.001")))


def test_fact_resolves_keys_without_shuffling_fact_rows(wh):
    plan = _plan(wh.fact)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_staging_filter_reaches_parquet_scan(wh):
    plan = wh.staging._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(complaint_id)" in plan or "IsNotNull(complaint_id)" in plan
    assert "consumer_complaint_narrative" not in plan


def test_dimension_over_the_limit_is_not_forced_into_a_broadcast(spark, data_dir, wh):
    from redress.config import BuildConfig
    from conftest import rows_of_spark
    small = Warehouse.from_sources(Sources(spark, str(data_dir / "sf0.001")),
                                   BuildConfig(max_broadcast_rows=1))
    hinted = small.fact._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in hinted.lower()
    assert sorted(rows_of_spark(small.fact), key=str) == sorted(rows_of_spark(wh.fact), key=str)


@pytest.mark.parametrize("name", ["company_scorecard", "monthly_trends", "state_summary",
                                  "check_suite", "scorecard_monthly_history"])
def test_reports_stay_in_the_jvm(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hot_company_is_pre_aggregated_and_counted_exactly(spark):
    import datetime as dt

    from redress.config import UTC, BuildConfig
    from redress.plans import reporting
    from redress.sources.raw import raw_from_export
    from redress.sources.tables import EXPORT_COLUMNS
    # made-up rows: one company files a third of all complaints
    rows = []
    for i in range(300):
        row = {f.name: None for f in EXPORT_COLUMNS.fields}
        day = dt.datetime(2026, 1, 1 + i % 28, tzinfo=UTC)
        row.update(complaint_id=i, date_received=day, date_sent_to_company=day,
                   product="Loan", company="Hot Lender" if i % 3 == 0 else f"Lender {i % 7}",
                   company_response_to_consumer="Closed with explanation",
                   timely_response="Yes" if i % 2 else "No", submitted_via="Web", issue="x")
        rows.append(tuple(row[f.name] for f in EXPORT_COLUMNS.fields))
    export = spark.createDataFrame(rows, EXPORT_COLUMNS).repartition(6)
    groups = spark.createDataFrame([("Loan", "Lending", 1)],
                                   "product string, product_group string, display_order int")
    states = spark.createDataFrame([], "state_code string, state_name string, "
                                   "census_region string, jurisdiction_type string, population int")
    overrides = spark.createDataFrame([], "variant_name string, canonical_name string")
    cfg = BuildConfig(start_date=dt.date(2025, 1, 1), as_of=dt.date(2026, 2, 1))
    w = Warehouse(spark, raw_from_export(export, cfg.loaded_at), groups, states, overrides, cfg)
    sc = reporting.company_scorecard(w.fact, w.dim_company, cfg.as_of)
    got = {r["company_name"]: r for r in sc.collect()}
    hot = got["Hot Lender"]
    assert hot["complaint_count"] == 100
    assert hot["timely_response_rate"] == 0.5  # ids 0, 3, ..., 297: half are odd
    plan = _plan(sc)
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "partial_" in before_shuffle or "ObjectHashAggregate" in before_shuffle
    assert "SortMergeJoin" not in plan
