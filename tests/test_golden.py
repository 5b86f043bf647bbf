"""A hand-worked nine-row example that reaches every response bucket.

The complaint rows, companies and lookup rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of_spark
from redress.config import UTC, BuildConfig
from redress.plans import audit, build, quality, reporting
from redress.plans.staging import response_flags
from redress.plans.warehouse import Warehouse
from redress.sources.raw import raw_from_export
from redress.sources.tables import EXPORT_COLUMNS


def _ts(d):
    return None if d is None else dt.datetime.combine(d, dt.time(0), UTC)


ROWS = [
    # id, received, sent, product, sub-product, company, state, response, timely
    (1, "2024-01-05", "2024-01-07", "Loan", "Auto", "ACME, INC.", "CA",
     "Closed with monetary relief", "Yes"),
    (2, "2024-01-20", "2024-01-19", " Loan ", "", "Acme, Inc.", " ca ",
     "Closed with explanation", "No"),
    (3, "2024-03-01", None, "Card", "Store", "Acme", "None", "In progress", "Yes"),
    (4, "2024-03-02", "2024-03-02", "Card", "Store", "Bolt",
     "United States Minor Outlying Islands", "Closed with non-monetary relief", "Yes"),
    (5, "2024-03-03", "2024-03-08", "Loan", None, "Bolt", "CA", None, None),
    (6, "2024-03-04", "2024-03-05", "Card", "Store", "Bolt", "QQ",
     "Closed with monetary relief (partial)", "Yes"),
    (7, "2024-03-05", "2024-03-09", "Card", "Store", "Bolt", "CA", "Untimely response", "No"),
    (8, "2023-12-31", "2024-01-02", "Loan", "Auto", "Bolt", "CA", "Closed with explanation",
     "Yes"),
    (None, "2024-02-01", "2024-02-01", "Loan", "Auto", "Bolt", "CA", "Closed with explanation",
     "Yes"),
]

CFG = BuildConfig(start_date=dt.date(2024, 1, 1), as_of=dt.date(2024, 3, 15),
                  loaded_at=dt.datetime(2024, 3, 15, tzinfo=UTC))


@pytest.fixture(scope="module")
def wh(spark):
    d = dt.date.fromisoformat
    data = []
    for i, rec, sent, prod, sub, comp, state, resp, timely in ROWS:
        row = {f.name: None for f in EXPORT_COLUMNS.fields}
        row.update(complaint_id=i, date_received=_ts(d(rec)),
                   date_sent_to_company=_ts(d(sent)) if sent else None, product=prod,
                   sub_product=sub, company=comp, state=state, submitted_via="Web",
                   company_response_to_consumer=resp, timely_response=timely, issue="x")
        data.append(tuple(row[f.name] for f in EXPORT_COLUMNS.fields))
    export = spark.createDataFrame(data, EXPORT_COLUMNS)
    groups = spark.createDataFrame([("Loan", "Lending", 1), ("Card", "Cards", 2)],
                                   "product string, product_group string, display_order int")
    states = spark.createDataFrame(
        [("CA", "California", "West", "state", 800000), ("WY", "Wyoming", "West", "state", 500000),
         ("UM", "Outlying Islands", None, "territory", None)],
        "state_code string, state_name string, census_region string, "
        "jurisdiction_type string, population int")
    overrides = spark.createDataFrame([("ACME, INC.", "Acme")],
                                      "variant_name string, canonical_name string")
    return Warehouse(spark, raw_from_export(export, CFG.loaded_at), groups, states, overrides,
                     CFG)


def test_staging_and_flags(wh):
    got = {r["complaint_id"]: r for r in response_flags(wh.staging).collect()}
    assert sorted(got, key=int) == [str(i) for i in range(1, 8)]
    states = {r["complaint_id"]: r["state_code"] for r in wh.staging.collect()}
    assert states == {"1": "CA", "2": "CA", "3": None, "4": "UM", "5": "CA", "6": "QQ", "7": "CA"}
    expect = {
        "1": (True, True, "monetary_relief", 2), "2": (False, False, "explanation_only", -1),
        "3": (True, False, "in_progress", None), "4": (True, True, "nonmonetary_relief", 0),
        "5": (None, None, "no_response", 5), "6": (True, False, "monetary_relief", 1),
        "7": (False, False, "other", 4)}
    for k, (t, r, b, days) in expect.items():
        row = got[k]
        assert (row["is_timely"], row["got_relief"], row["response_bucket"],
                row["days_to_company"]) == (t, r, b, days)


def test_dimensions(wh):
    counts = {r["company_name"]: r["name_variant_count"] for r in wh.dim_company.collect()}
    assert counts == {"Acme": 3, "Bolt": 1}
    assert wh.dim_product.count() == 3
    assert wh.dim_date.count() == 75
    assert wh.dim_state.count() == 3


def test_scorecard(wh):
    sc = {r["company_name"]: r for r in reporting.company_scorecard(
        wh.fact, wh.dim_company, CFG.as_of).collect()}
    a, b = sc["Acme"], sc["Bolt"]
    assert (a["complaint_count"], a["median_days_to_company"]) == (3, 0.5)
    assert abs(a["timely_response_rate"] - 2 / 3) < 1e-12
    assert abs(a["relief_rate"] - 1 / 3) < 1e-12
    assert (b["complaint_count"], b["timely_response_rate"], b["relief_rate"],
            b["median_days_to_company"]) == (4, 0.5, 0.25, 2.5)


def test_trends(wh):
    t = reporting.monthly_trends(wh.fact, wh.dim_product, CFG.start_date, CFG.as_of).collect()
    assert len(t) == 6
    got = {(r["year_month"], r["product_group"]): (r["complaint_count"],
                                                   r["timely_response_rate"], r["relief_rate"])
           for r in t}
    assert got[("2024-01", "Lending")] == (2, 0.5, 0.5)
    assert got[("2024-03", "Lending")] == (1, 0.0, 0.0)
    assert got[("2024-03", "Cards")] == (4, 0.75, 0.25)
    for k in [("2024-01", "Cards"), ("2024-02", "Lending"), ("2024-02", "Cards")]:
        assert got[k] == (0, None, None)


def test_state_summary(wh):
    s = reporting.state_summary(wh.fact, wh.dim_product, wh.dim_state).collect()
    got = {(r["state_code"], r["product_group"]): (r["complaint_count"], r["complaints_per_100k"])
           for r in s}
    assert got == {("CA", "Lending"): (3, 0.38), ("CA", "Cards"): (1, 0.13),
                   ("UM", "Cards"): (1, None), ("UM", "Lending"): (0, None),
                   ("WY", "Lending"): (0, 0.0), ("WY", "Cards"): (0, 0.0)}
    assert sum(v[0] for v in got.values()) == 5
    assert quality.bucket_sum_check(reporting.state_summary(
        wh.fact, wh.dim_product, wh.dim_state)).count() == 0


def test_audit(wh):
    rows = {r["source"]: r for r in audit.audit_reconcile(
        wh.raw, wh.fact, wh.dim_product, dt.date(2024, 1, 1), ["Loan", "Card"]).collect()}
    raw, star = rows["legacy_monolith"], rows["star_schema"]
    assert (raw["companies"], raw["complaints"], raw["timely_ct"], raw["relief_ct"]) == (3, 7, 5, 2)
    assert (star["companies"], star["complaints"], star["timely_ct"], star["relief_ct"]) == \
        (2, 7, 4, 2)


def test_checks_find_the_planted_defects(wh):
    reports = {"agg_company_scorecard": reporting.company_scorecard(wh.fact, wh.dim_company, CFG.as_of),
               "agg_complaint_trends_monthly": reporting.monthly_trends(wh.fact, wh.dim_product, CFG.start_date, CFG.as_of),
               "agg_state_summary": reporting.state_summary(wh.fact, wh.dim_product, wh.dim_state)}
    results = quality.check_suite(build.checked_tables(wh, reports.get)).collect()
    failed = {(r["table_name"], r["check"]): r["failures"] for r in results
              if r["status"] == "fail"}
    assert failed[("raw", "complaint_id_not_null")] == 1
    assert failed[("fct_complaints", "is_timely_not_null")] == 1
    assert failed[("fct_complaints", "got_relief_not_null")] == 1
    assert failed[("fct_complaints", "state_code_in_dim_state")] == 1
    assert len(failed) == 4
    assert len(results) == 85


def rows(df):
    return sorted(rows_of_spark(df), key=str)


JAN, FEB, MAR = "2024-01-01", "2024-02-01", "2024-03-01"


def test_names_and_product_pairs(wh):
    assert rows(wh.canonical_names) == [("ACME, INC.", "Acme"), ("Acme", "Acme"), ("Acme, Inc.", "Acme"), ("Bolt", "Bolt")]
    got = rows(wh.dim_product.select("product", "sub_product", "product_group", "display_order"))
    assert got == [("Card", "Store", "Cards", 2), ("Loan", "Auto", "Lending", 1), ("Loan", None, "Lending", 1)]


def test_company_reports(wh):
    assert rows(reporting.company_monthly_counts(wh.fact, wh.dim_company)) == [
        ("Acme", JAN, 2, 0.5, 0.5), ("Acme", MAR, 1, 1.0, 0.0), ("Bolt", MAR, 4, 0.5, 0.25)]
    mix = reporting.company_response_mix(wh.fact, wh.dim_company, CFG.as_of)
    assert mix.columns == ["company_name", "complaint_count", "explanation_only_count", "in_progress_count",
                           "nonmonetary_relief_count", "monetary_relief_count", "other_count", "no_response_count", "untimely_count"]
    assert rows(mix) == [("Acme", 3, 1, 1, 0, 1, 0, 0, 1), ("Bolt", 4, 0, 0, 1, 1, 1, 1, 1)]
    assert rows(reporting.forwarding_anomalies(wh.fact, wh.dim_company)) == [("Acme", 3, 1, 1, -1)]
    assert rows(reporting.group_company_leaders(wh.fact, wh.dim_company, wh.dim_product, CFG.as_of, k=1)) == [
        ("Cards", 1, "Bolt", 3, 0.75), ("Lending", 1, "Acme", 2, round(2 / 3, 9))]
    recent = reporting.group_company_leaders(wh.fact, wh.dim_company, wh.dim_product, CFG.as_of, days=13)
    assert rows(recent) == [("Cards", 1, "Bolt", 3, 1.0), ("Lending", 1, "Bolt", 1, 1.0)]  # from 2 March on


def test_top_companies_break_ties_by_name(spark):
    counts = [("k1", "beta", 5), ("k2", "Zeta", 5), ("k3", "small", 1), ("k4", "most", 9), ("k5", "Éta", 5)]
    card = spark.createDataFrame([(*c, 0.5, 0.5, 1.0) for c in counts], "company_key string, company_name string, "
                                 "complaint_count long, timely_response_rate double, relief_rate double, median_days_to_company double")
    assert [(r["rank"], r["company_name"]) for r in reporting.top_companies(card, 4).collect()] == [
        (1, "most"), (2, "Zeta"), (3, "beta"), (4, "Éta")]


def test_product_and_delay_reports(wh):
    assert rows(reporting.product_pair_summary(wh.fact, wh.dim_product)) == [
        ("Card", "Store", "Cards", 4, 0.75, 0.25, 1.0), ("Loan", "Auto", "Lending", 1, 1.0, 1.0, 2.0),
        ("Loan", None, "Lending", 2, 0.0, 0.0, 2.0)]
    assert rows(reporting.days_to_company_by_group(wh.fact, wh.dim_product)) == [
        ("Cards", 4, 3, 0, 1.0, 3.4), ("Lending", 3, 3, 1, 2.0, 4.4)]
    assert rows(reporting.channel_response_lag(wh.fact)) == [("Web", 7, 1.5, round(2 / 7, 9))]


def test_monthly_grids(wh):
    by_bucket = reporting.response_bucket_monthly(wh.fact, CFG.start_date, CFG.as_of)
    got = {(r[0], r[1]): r[2:] for r in rows(by_bucket)}
    assert len(got) == 18 and all(v == (0, None) for (month, _), v in got.items() if month == FEB)
    assert {k[1]: v for k, v in got.items() if k[0] == JAN and v[0]} == {"monetary_relief": (1, 0.5), "explanation_only": (1, 0.5)}
    assert got[MAR, "explanation_only"] == (0, 0.0) and got[MAR, "other"] == (1, 0.2)
    got = rows(reporting.state_month_counts(wh.fact, wh.dim_state, CFG.start_date, CFG.as_of))
    assert len(got) == 9
    assert [r for r in got if r[2]] == [("CA", JAN, 2, 1), ("CA", MAR, 2, 0), ("UM", MAR, 1, 1)]


def test_rolling_counts_cover_28_days(wh):
    got = {(r[0], r[1]): r[2:] for r in rows(reporting.rolling_28d_counts(wh.fact, wh.dim_product, CFG.start_date, CFG.as_of))}
    assert len(got) == 75 * 2
    assert [got[d, "Lending"] for d in ("2024-01-04", "2024-01-20", "2024-02-01", "2024-02-02", "2024-02-16", "2024-02-17")] == [
        (0, 0), (1, 2), (0, 2), (0, 1), (0, 1), (0, 0)]


def test_census_regions_leave_unknown_populations_out_of_rates(wh):
    summary = reporting.state_summary(wh.fact, wh.dim_product, wh.dim_state)
    assert rows(reporting.census_region_summary(summary)) == [
        ("West", "Cards", 2, 1, 1300000, 0.08), ("West", "Lending", 1, 3, 1300000, 0.23),
        (None, "Cards", 2, 1, None, None), (None, "Lending", 1, 0, None, None)]


def test_tags_count_once_a_complaint(spark, wh):
    tags = ["Older American, Servicemember", "Servicemember,Servicemember", None, "Servicemember"]
    keys = {r["sub_product"]: r["product_key"] for r in wh.dim_product.where("product = 'Loan'").collect()}
    frame = spark.createDataFrame([(t, k, True, t is None) for t, k in zip(tags, [keys["Auto"], keys[None], keys["Auto"], None])],
                                  "tags string, product_key string, is_timely boolean, got_relief boolean")
    assert rows(reporting.tag_summary(frame, wh.dim_product)) == [
        ("Older American", "Lending", 1, 1.0, 0.0), ("Servicemember", "Lending", 2, 1.0, 0.0),
        ("Servicemember", None, 1, 1.0, 0.0), ("none", "Lending", 1, 1.0, 1.0)]


def test_growth_needs_a_month_with_complaints_a_year_before(spark):
    d = dt.date
    trends = spark.createDataFrame(
        [(d(2023, 1, 1), "Loans", 1, 4), (d(2024, 1, 1), "Loans", 1, 5), (d(2023, 2, 1), "Loans", 1, 0), (d(2024, 2, 1), "Loans", 1, 3),
         (d(2023, 1, 1), None, None, 2), (d(2024, 1, 1), None, None, 1)],
        "month_start_date date, product_group string, display_order int, complaint_count long")
    got = [r for r in rows(reporting.yoy_monthly_growth(trends)) if r[0] > "2024"]
    assert got == [(JAN, "Loans", 1, 5, 4, 0.25), (JAN, None, None, 1, 2, -0.5), (FEB, "Loans", 1, 3, 0, None)]
    assert all(r[4:] == (None, None) for r in rows(reporting.yoy_monthly_growth(trends)) if r[0] < "2024")


def test_old_scorecard_reads_raw_rows(wh):
    got = rows_of_spark(audit.legacy_scorecard(wh.raw, CFG.as_of, ["Loan", "Card"]))
    assert got == [("Bolt", 6, 4, 1, 66.7, 16.7), ("ACME, INC.", 1, 1, 1, 100.0, 100.0), ("Acme", 1, 1, 0, 100.0, 0.0)]
    assert [r[:2] for r in rows_of_spark(audit.legacy_scorecard(wh.raw, CFG.as_of, ["Loan"], days=40))] == [("Bolt", 1)]


def test_audit_names_the_companies_that_differ(wh):
    args = (wh.raw, wh.fact, wh.dim_product, wh.company_lookup, wh.dim_company, dt.date(2024, 1, 1))
    assert rows(audit.audit_by_company(*args, ["Loan", "Card"])) == [
        ("Acme", 2, 2, 1, 3, 2, 1, False), ("Bolt", 5, 3, 1, 4, 2, 1, False)]
    assert rows(audit.audit_by_company(*args, ["Card"])) == [("Acme", 1, 1, 0, 1, 1, 0, True), ("Bolt", 3, 2, 1, 3, 2, 1, True)]


def test_fact_checks(wh):
    assert rows(quality.row_parity(wh.staging, wh.fact)) == [(7, 7, 0, True)]
    assert rows(quality.row_parity(wh.staging, wh.fact.where("company_key is null"))) == [(7, 0, -7, False)]
    nulls = {r[0]: r[1] for r in rows(quality.fact_null_counts(wh.fact))}
    assert nulls == {c: int(c in ("is_timely", "got_relief")) for c in quality.FACT_NOT_NULL}
    orphans = lambda products: rows(quality.fact_orphans(wh.fact, wh.dim_company, products, wh.dim_state, wh.dim_date))
    assert orphans(wh.dim_product) == [("state_code", "QQ", 1)]
    cards = wh.dim_product.where("product = 'Card'").first()["product_key"]
    assert orphans(wh.dim_product.where("product = 'Loan'")) == [("product_key", cards, 4), ("state_code", "QQ", 1)]


def test_grain_checks_find_repeated_rows(wh):
    card = reporting.company_scorecard(wh.fact, wh.dim_company, CFG.as_of)
    trends = reporting.monthly_trends(wh.fact, wh.dim_product, CFG.start_date, CFG.as_of)
    summary = reporting.state_summary(wh.fact, wh.dim_product, wh.dim_state)
    clean = quality.aggregate_grain_checks(card, trends, summary).collect()
    assert len(clean) == 6 and {r["status"] for r in clean} == {"pass"}
    twice = quality.aggregate_grain_checks(card.unionByName(card), trends.unionByName(trends.limit(1)), summary)
    assert {r["check"]: r["failures"] for r in twice.collect() if r["failures"]} == {"scorecard_key_unique": 2, "trends_grain_unique": 1}
