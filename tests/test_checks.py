"""Checks pass on clean lookups and find defects planted in made-up ones."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from redress.config import UTC, BuildConfig
from redress.plans import quality
from redress.sources import Sources, read_lookup


def _rows(df):
    return {r["check"]: (r["failures"], r["status"]) for r in df.collect()}


def test_lookup_checks_find_planted_defects(spark):
    # made-up lookup rows with one defect per check family
    groups = spark.createDataFrame(
        [("Loan", "Lending", 1), ("Loan", "Lending", 1), (None, "Cards", 2), ("Card", None, 2)],
        "product string, product_group string, display_order int")
    states = spark.createDataFrame(
        [("CA", "California", "West", "state", 1), ("CA", None, "Pacific", "province", None),
         (None, "Nowhere", None, None, 5)],
        "state_code string, state_name string, census_region string, "
        "jurisdiction_type string, population int")
    overrides = spark.createDataFrame(
        [("Acme Inc", "Acme"), ("ACME INC", "Acme Corp"), ("Ghost LLC", "Ghost"), (None, None)],
        "variant_name string, canonical_name string")
    spellings = spark.createDataFrame([("Acme Inc",), ("Bolt",)], "company_name_raw string")
    got = _rows(quality.lookup_table_checks(groups, states, overrides, spellings))
    assert len(got) == 13
    assert got["product_unique"] == (1, "fail")
    assert got["product_not_null"] == (1, "fail")
    assert got["product_group_not_null"] == (1, "fail")
    assert got["state_code_unique"] == (1, "fail")
    assert got["state_code_not_null"] == (1, "fail")
    assert got["state_name_not_null"] == (1, "fail")
    assert got["jurisdiction_type_not_null"] == (1, "fail")
    assert got["census_region_accepted"] == (1, "fail")
    assert got["jurisdiction_type_accepted"] == (1, "fail")
    assert got["variant_name_not_null"] == (1, "fail")
    assert got["canonical_name_not_null"] == (1, "fail")
    assert got["variant_upper_unique"] == (1, "fail")
    assert got["variant_in_staging"] == (2, "fail")
    collisions = quality.override_collisions(overrides).collect()
    assert [(r["variant_upper"], r["rows"], r["targets"]) for r in collisions] == \
        [("ACME INC", 2, 2)]


def test_lookup_checks_pass_on_the_given_lookups(spark, data_dir):
    src = Sources(spark, str(data_dir / "sf0.01"))
    spellings = src.export().select(F.col("company").alias("company_name_raw"))
    got = _rows(quality.lookup_table_checks(src.product_groups(), src.state_population(),
                                            src.name_overrides(), spellings))
    for name in ["product_unique", "product_not_null", "state_code_unique",
                 "census_region_accepted", "jurisdiction_type_accepted", "variant_upper_unique"]:
        assert got[name] == (0, "pass"), name


def test_lookups_load_from_csv_with_pinned_types(spark):
    path = tempfile.mkdtemp(prefix="redress-test-") + "/states.csv"
    with open(path, "w") as fh:  # made-up rows: code NA is a real code, blanks are NULL
        fh.write("state_code,state_name,census_region,jurisdiction_type,population\n"
                 "NA,Islands of Na,,territory,\n"
                 "CA,California,West,state,800000\n")
    rows = {r["state_code"]: r for r in read_lookup(spark, path, "state_population").collect()}
    assert rows["NA"]["population"] is None and rows["NA"]["census_region"] is None
    assert rows["CA"]["population"] == 800000
    assert read_lookup(spark, path, "state_population").schema["population"].dataType \
        .simpleString() == "int"


def test_freshness_grades(spark):
    loaded = dt.datetime(2026, 8, 6, tzinfo=UTC)
    raw = spark.createDataFrame([(loaded, loaded)], "date_received timestamp, _loaded_at timestamp")
    grades = []
    for hours in (25, 27, 49, 73):
        out = quality.source_freshness(raw, loaded + dt.timedelta(hours=hours)).first()
        grades.append(out["status"])
        assert abs(out["age_hours"] - hours) < 1e-9
    assert grades == ["pass", "warn", "warn", "error"]
    old = quality.source_freshness(raw, loaded + dt.timedelta(days=500)).first()
    assert old["newest_loaded_at"] is None and old["status"] == "error"


def test_drop_report_accounts_for_every_row(spark, data_dir):
    export = Sources(spark, str(data_dir / "odd")).export()
    report = {r["reason"]: r["row_count"]
              for r in quality.staging_drop_report(export, BuildConfig()).collect()}
    assert set(report) == {"null_id", "before_start", "kept"}
    assert sum(report.values()) == export.count()
