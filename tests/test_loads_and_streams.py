"""Loads, upserts and streams: reruns, restarts and batching give the same tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_frame, rows_of_spark
from redress.config import UTC
from redress.plans import revisions
from redress.plans.oracle import MERGE_REVISIONS, RESPONSE_HISTORY, STREAM_DAILY_COUNTS
from redress.plans.warehouse import Warehouse
from redress.sources import Sources, ingest_export, read_published
from redress import streaming

STAMP = dt.datetime(2026, 8, 6, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="redress-test-")


def test_ingest_replaces_instead_of_appending(spark, folder):
    root = _scratch()
    export = Sources(spark, str(folder)).export()
    _, first = ingest_export(spark, export, root, STAMP)
    table, second = ingest_export(spark, export, root, STAMP)
    assert first == second == export.count()
    assert table.count() == first
    assert "consumer_complaint_narrative" not in table.columns


def test_ingest_limit_and_missing_narrative(spark, folder):
    export = Sources(spark, str(folder)).export()
    _, n = ingest_export(spark, export, _scratch(), STAMP, limit=10)
    assert n == 10
    with pytest.raises(ValueError):
        ingest_export(spark, export.drop("consumer_complaint_narrative"), _scratch(), STAMP)


def test_unpublished_build_stays_invisible(spark, folder):
    from redress.sources import Publisher
    root = _scratch()
    pub = Publisher(spark, root)
    pub.write("t", spark.range(3))
    pub.publish()
    stopped = Publisher(spark, root)
    stopped.write("t", spark.range(10))  # never published, as if the run stopped here
    assert read_published(spark, root, "t").count() == 3


def test_revision_upsert_is_idempotent_and_order_free(spark, folder):
    src = Sources(spark, str(folder))
    store = revisions.ComplaintStore(spark, _scratch())
    store.initialize(src.export())
    stamps = [r[0] for r in src.revisions().select("exported_at").distinct()
              .orderBy(F.desc("exported_at")).collect()]
    for stamp in stamps[:3]:  # newest first: older exports arrive late
        store.apply(src.revisions().where(F.col("exported_at") == stamp))
    store.apply(src.revisions())
    store.apply(src.revisions())  # a re-delivered export changes nothing
    assert_same_rows(store.read(), duck_frame(folder, MERGE_REVISIONS))


def test_history_sorts_versions_once_and_leaves_out_conflicts(spark, capsys):
    # made-up versions: (id, source, exported, valid from, response, timely, sent, state)
    day = [dt.datetime(2026, 1, d, tzinfo=UTC) for d in range(1, 5)]
    rows = [(1, 0, None, day[1], "open", "Yes", None, "NY"), (1, 0, None, day[0], "open", "Yes", None, "NY"),
            (1, 0, None, None, "open", "Yes", None, "NY"), (1, 1, day[2], day[2], "open", "Yes", None, "NY"),
            (1, 1, day[3], day[3], "closed", "Yes", None, "NY"), (1, 1, day[3], day[3], "closed", "Yes", None, "NY"),
            (2, 0, None, day[0], "open", None, None, "NY"), (2, 0, None, day[0], "open", "Yes", None, "NY"),
            (3, 0, None, day[0], "open", None, None, None), (3, 1, day[1], day[1], "open", None, None, "NY"),
            (3, 1, day[1], day[1], "open", None, None, None), (3, 1, day[2], day[2], "open", None, None, None)]
    candidates = spark.createDataFrame(rows, revisions._CANDIDATE_SCHEMA)
    history = revisions.history_from_candidates(candidates)
    got = rows_of_spark(history.select("company_response", "valid_from", "valid_to", "is_current").orderBy("valid_from"))
    at = [d.replace(tzinfo=None).isoformat() for d in day]
    assert got == [("open", at[0], at[3], False), ("closed", at[3], None, True)]
    assert {r[0] for r in revisions.conflicting_ids(candidates).collect()} == {2, 3}
    capsys.readouterr()
    history.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and "Join" not in plan and plan.count("Sort [") == plan.count("Exchange ") == 1


def test_history_dealt_over_many_tasks_is_the_same(spark, folder, monkeypatch):
    monkeypatch.setattr(revisions, "VERSIONS_PER_TASK", 50)
    src = Sources(spark, str(folder))
    store = revisions.HistoryStore(spark, _scratch())
    store.initialize(src.export())
    store.apply(src.revisions())
    expect = duck_frame(folder, RESPONSE_HISTORY)
    assert_same_rows(store.read().select(*expect.columns), expect)
    assert_same_rows(revisions.response_history(src.export(), src.revisions()).select(*expect.columns), expect)


def test_incremental_refresh_in_batches_equals_full_rebuild(spark, folder):
    src = Sources(spark, str(folder))
    lookups = {"product_groups": src.product_groups(),
               "state_population": src.state_population(),
               "name_overrides": src.name_overrides()}
    refresher = revisions.FactRefresher(spark, _scratch(), lookups)
    refresher.initialize(src.export())
    days = [r[0] for r in src.revisions().select(F.to_date("exported_at").alias("d"))
            .distinct().orderBy("d").collect()]
    for day in days[:2]:
        refresher.refresh(src.revisions().where(F.to_date("exported_at") == day))
    refresher.refresh(src.revisions())
    refresher.refresh(src.revisions())
    latest = revisions.merge_revisions(src.export(), src.revisions())
    full = Warehouse(spark, revisions.as_raw_export(latest, refresher.cfg.loaded_at), lookups["product_groups"],
                     lookups["state_population"], lookups["name_overrides"], refresher.cfg).fact
    got = refresher.read()
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(full.select(got.columns)), key=str)


def test_split_export_and_repeated_load_lose_nothing(spark, folder):
    src = Sources(spark, str(folder))
    store = revisions.ComplaintStore(spark, _scratch())
    even = F.pmod("complaint_id", F.lit(2)) == 0
    for _ in range(2):  # the whole load runs twice on one store
        store.initialize(src.export())
        store.apply(src.revisions().where(even))  # one delivery of each export
        store.apply(src.revisions().where(~even))  # the rest of the same exports
    assert_same_rows(store.read(), duck_frame(folder, MERGE_REVISIONS))


def test_upsert_stream_reads_folders_of_part_files_and_resumes(spark, folder):
    src, landing, checkpoint = Sources(spark, str(folder)), _scratch(), _scratch() + "/ckpt"
    store = revisions.ComplaintStore(spark, _scratch())
    store.initialize(src.export())
    parts = src.revisions().randomSplit([0.5, 0.5], seed=3)
    for number, part in enumerate(parts):
        part.repartition(2).write.parquet(f"{landing}/complaint_revisions_{number}.parquet")
        streaming.start_revision_upsert(spark, landing, store, checkpoint, files_per_trigger=1).awaitTermination()
    assert_same_rows(store.read(), duck_frame(folder, MERGE_REVISIONS))


def _land(spark, folder, n_files: int) -> str:
    landing = _scratch()
    (Sources(spark, str(folder)).export().repartition(n_files)
     .write.mode("overwrite").parquet(landing + "/tmp"))
    import glob
    import shutil
    for i, f in enumerate(sorted(glob.glob(landing + "/tmp/part-*.parquet"))):
        shutil.copy(f, f"{landing}/complaint_export_{i}.parquet")
    return landing


def test_stream_ingest_restarts_without_loss_or_repeats(spark, folder):
    landing = _land(spark, folder, 4)
    out, ckpt = _scratch() + "/raw", _scratch() + "/ckpt"
    q = streaming.start_ingest(spark, landing, out, ckpt, files_per_trigger=1,
                               available_now=True)
    q.processAllAvailable()
    q.stop()
    q = streaming.start_ingest(spark, landing, out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(out).drop("_loaded_at")
    expect = Sources(spark, str(folder)).export().drop("consumer_complaint_narrative")
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(expect), key=str)


def test_stream_daily_counts_match_batch(spark, folder):
    landing = _land(spark, folder, 3)
    out, ckpt = _scratch() + "/counts", _scratch() + "/ckpt"
    for _ in range(2):  # second start resumes from the checkpoint and adds nothing
        q = streaming.start_daily_counts(spark, landing, out, ckpt, files_per_trigger=1)
        q.awaitTermination()
    got = streaming.read_daily_counts(spark, out)
    assert_same_rows(got, duck_frame(folder, STREAM_DAILY_COUNTS))


def test_history_store_in_late_batches_equals_full_history(spark, folder):
    from redress.plans.oracle import RESPONSE_HISTORY
    src = Sources(spark, str(folder))
    store = revisions.HistoryStore(spark, _scratch())
    store.initialize(src.export())
    stamps = [r[0] for r in src.revisions().select("exported_at").distinct()
              .orderBy(F.desc("exported_at")).collect()]
    for stamp in stamps[:3]:  # newest exports first, older ones arrive late
        store.apply(src.revisions().where(F.col("exported_at") == stamp))
    store.apply(src.revisions())
    store.apply(src.revisions())
    cols = ["complaint_id", "company_response", "timely_response", "sent_to_company_at",
            "state", "valid_from", "valid_to", "is_current"]
    assert_same_rows(store.read().select(*cols), duck_frame(folder, RESPONSE_HISTORY))


def test_build_counts_rerun_and_failed_build_not_published(spark, folder):
    from redress import jobs
    from redress.plans import build
    from redress.plans.warehouse import Warehouse
    from redress.sources.raw import raw_from_export
    src = Sources(spark, str(folder))
    root = _scratch()

    def run(**kw):
        return build.warehouse_build(spark, raw_from_export(src.export(), STAMP),
                                     src.product_groups(), src.state_population(),
                                     src.name_overrides(), root, **kw)

    report, checks, first = run()
    counts = {r["table_name"]: r["row_count"] for r in report.collect()}
    w = Warehouse.from_sources(src)
    assert counts["staging"] == w.staging.count()
    assert counts["fct_complaints"] == counts["staging"]
    assert counts["dim_company"] == jobs.dim_company(spark, str(folder)).count()
    assert counts["agg_company_scorecard"] == jobs.company_scorecard(spark, str(folder)).count()
    assert counts["agg_state_summary"] == jobs.state_summary(spark, str(folder)).count()
    assert checks.count() == 85
    report2, _, second = run()
    assert {r["table_name"]: r["row_count"] for r in report2.collect()} == counts
    assert sorted(rows_of_spark(read_published(spark, root, "fct_complaints")), key=str) == \
        sorted(rows_of_spark(spark.read.parquet(f"{root}/builds/{first}/fct_complaints")), key=str)
    with pytest.raises(build.BuildFailed):
        run(fail_on_checks=True)  # this data fails some declared checks
    from redress.sources.publish import latest_build
    assert latest_build(spark, root) == second


def test_refresh_adds_new_companies_to_the_dimensions(spark, folder):
    src = Sources(spark, str(folder))
    lookups = {"product_groups": src.product_groups(),
               "state_population": src.state_population(),
               "name_overrides": src.name_overrides()}
    refresher = revisions.FactRefresher(spark, _scratch(), lookups)
    refresher.initialize(src.export())
    # a made-up revision of an existing complaint, now filed against a new company
    one = src.revisions().limit(1).withColumn("company", F.lit("Brand New Lender LLC")) \
        .withColumn("exported_at", F.lit(dt.datetime(2026, 12, 1, tzinfo=UTC)))
    refresher.refresh(one)
    names = {r["company_name"]: r["company_key"] for r in refresher.dim_company().collect()}
    assert "Brand New Lender LLC" in names
    fact_keys = {r["company_key"] for r in refresher.read().collect()}
    assert names["Brand New Lender LLC"] in fact_keys
    assert fact_keys - {None} <= set(names.values())


def test_every_job_handles_empty_complaint_tables(spark, folder):
    from redress import jobs
    empty = _scratch()
    for t in ["complaint_export", "complaint_revisions"]:
        spark.read.parquet(str(folder / f"{t}.parquet")).limit(0) \
            .write.parquet(f"{empty}/{t}.parquet")
    for t in ["product_groups", "state_population", "name_overrides"]:
        spark.read.parquet(str(folder / f"{t}.parquet")).write.parquet(f"{empty}/{t}.parquet")
    for name in ["fct_complaints", "company_scorecard", "monthly_trends", "state_summary",
                 "audit_reconcile", "merge_revisions", "response_history", "stream_ingest",
                 "stream_daily_counts", "incremental_fact_refresh", "name_variant_groups",
                 "scorecard_monthly_history", "export_profile"]:
        getattr(jobs, name)(spark, empty).collect()
    audit = {r["source"]: r for r in jobs.audit_reconcile(spark, empty).collect()}
    assert audit["star_schema"]["complaints"] == 0 and audit["star_schema"]["timely_ct"] is None
