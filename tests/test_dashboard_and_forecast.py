"""Cube, surges, freshness, forecasts and build comparisons against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from conftest import rows_of_spark
from redress import jobs
from redress.config import UTC
from redress.plans import build, dashboard, quality
from redress.plans.fact import FACT_SCHEMA

RNG = random.Random(3)
MONDAY = dt.date(2024, 1, 1)


def fact_row(day: dt.date, company: str | None) -> tuple:
    return ("1", day, company, RNG.choice(["p1", "p2", "p3", None]), RNG.choice(["CA", "WY", None]), "Web", "other",
            RNG.choice([True, False, None]), RNG.choice([True, False, None]), RNG.choice([None, -1, 0, 2, 5]))


FACT = [fact_row(MONDAY + dt.timedelta(days=RNG.randint(0, 60)), RNG.choice(["a", "b", "c", None])) for _ in range(300)]
PRODUCTS = {"p1": "Loans", "p2": "Cards", "p3": None}


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(FACT, FACT_SCHEMA)


def test_cube_matches_plain_totals(spark, fact):
    cells = defaultdict(list)
    for r in FACT:
        values = (r[1].replace(day=1).isoformat(), PRODUCTS.get(r[3]), r[4])
        for everything in itertools.product([True, False], repeat=3):
            cells[everything + tuple(None if e else v for e, v in zip(everything, values))].append(r)
    share = lambda rows, k: round(sum(r[k] is True for r in rows) / len(rows), 9)
    expected = [(*key, len(rows), len({r[2] for r in rows} - {None}), share(rows, 7), share(rows, 8),
                 float(statistics.median(d)) if (d := [r[9] for r in rows if r[9] is not None]) else None)
                for key, rows in cells.items()]
    products = spark.createDataFrame(list(PRODUCTS.items()), "product_key string, product_group string")
    got = rows_of_spark(dashboard.dashboard_cube(fact, products))
    assert sorted(got, key=str) == sorted(expected, key=str)
    totals = Counter()
    for r in got:
        totals[r[:3]] += r[6]
    assert len(totals) == 8 and set(totals.values()) == {len(FACT)}


def test_surges_count_absent_weeks_as_zero(spark):
    week = lambda k: MONDAY + dt.timedelta(weeks=k)
    counts = {("a", 0): 24, ("a", 12): 12, ("a", 13): 1, ("b", 14): 3, ("b", 15): 20, ("b", 30): 9, ("c", 5): 50}
    rows = [fact_row(week(k) + dt.timedelta(days=n % 7), name) for (name, k), many in counts.items() for n in range(many)]
    names = spark.createDataFrame([(n, n.upper()) for n in "abc"], "company_key string, company_name string")
    find = lambda rows: dashboard.complaint_surges(spark.createDataFrame(rows, FACT_SCHEMA), names, MONDAY, week(30) + dt.timedelta(days=6))
    score = lambda n, expected: (n, round(expected, 9), round((n - expected) / math.sqrt(expected + 1), 9))
    expected = [("A", week(12).isoformat(), *score(12, 2.0)), ("B", week(14).isoformat(), *score(3, 0.0)),
                ("B", week(15).isoformat(), *score(20, 0.25)), ("B", week(30).isoformat(), *score(9, 0.0))]
    assert sorted(rows_of_spark(find(rows))) == expected
    assert sorted(rows_of_spark(find([r for r in rows if r[1] < week(15)]))) == expected[:2]  # later weeks change nothing


def test_freshness_of_each_day(spark):
    at = lambda *a: dt.datetime(*a, tzinfo=UTC)
    loads = [(at(2026, 8, 6), at(2026, 8, 5)), (at(2026, 8, 6), None), (at(2026, 8, 8, 1), at(2026, 8, 1)), (at(2026, 8, 8, 1), at(2026, 8, 1)),
             (at(2026, 8, 9), at(2025, 7, 7, 12)), (None, at(2026, 8, 1))]
    frame = spark.createDataFrame(loads, "_loaded_at timestamp, date_received timestamp")
    got = sorted(rows_of_spark(quality.freshness_history(frame, dt.date(2026, 8, 5), dt.date(2026, 8, 13))))
    day = lambda n: f"2026-08-{n:02d}T00:00:00"
    assert got == [
        (day(5), None, None, "error"), (day(6), day(6), 0.0, "pass"), (day(7), day(6), 24.0, "pass"), (day(8), day(6), 48.0, "warn"),
        (day(9), day(9), 0.0, "pass"), (day(10), day(9), 24.0, "pass"), (day(11), day(9), 48.0, "warn"),
        (day(12), "2026-08-08T01:00:00", 95.0, "error"), (day(13), "2026-08-08T01:00:00", 119.0, "error")]
    assert quality.freshness_history(frame.limit(0), dt.date(2026, 8, 5), dt.date(2026, 8, 13)).count() == 9


def monthly(spark, value) -> object:
    rows = [(dt.date(2020 + k // 12, k % 12 + 1, 1), "Loans", 1, int(value(k))) for k in range(60)]
    return spark.createDataFrame(rows, "month_start_date date, product_group string, display_order int, complaint_count long")


def test_scorecard_change_between_builds(spark):
    schema = "company_name string, complaint_count long, timely_response_rate double, relief_rate double, median_days_to_company double"
    before = spark.createDataFrame([("A", 4, 0.5, 0.25, 2.0), ("B", 1, 1.0, 0.0, None), ("Gone", 2, 1.0, 1.0, 1.0)], schema)
    after = spark.createDataFrame([("A", 6, 0.75, 0.25, 1.0), ("B", 1, 1.0, 0.0, 3.0), ("a", 1, 0.0, 0.0, 0.0)], schema)
    expected = [("A", 4, 6, 2, 0.25, 0.0, -1.0), ("B", 1, 1, 0, 0.0, 0.0, None), ("Gone", 2, 0, -2, None, None, None), ("a", 0, 1, 1, None, None, None)]
    assert sorted(rows_of_spark(build.scorecard_change(before, after))) == expected
    swapped = sorted(rows_of_spark(build.scorecard_change(after, before)))
    assert swapped == [(n, b, a, -c, *(None if x is None else -x for x in rest)) for n, a, b, c, *rest in expected]
    assert all(not any(x for x in r[3:]) for r in rows_of_spark(build.scorecard_change(before, before)))


def test_two_builds_keep_their_checks_and_scorecards(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    gate = jobs.warehouse_checks_gate(spark, folder).toPandas()
    assert gate.groupby("as_of").size().tolist() == [85, 85] and gate["build_id"].nunique() == 2
    assert not gate.duplicated(["as_of", "table_name", "check_type", "column_name"]).any()
    assert set(gate["check_type"]) == {"not_null", "unique", "unique_combination", "relationships", "accepted_values"}
    changes = jobs.company_scorecard_delta(spark, folder).collect()
    now = {r["company_name"]: r["complaint_count"] for r in jobs.company_scorecard(spark, folder).collect()}
    assert {r["company_name"]: r["count_before"] for r in changes if r["count_before"]} == now
    suite = {(r["table_name"], r["check"]): r["failures"] for r in jobs.check_suite(spark, folder).collect()}
    assert len(suite) == 85 and sum(suite.values()) == gate[gate["as_of"] == gate["as_of"].min()]["failures"].sum()
