"""Comparisons with what is usual, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from redress import jobs
from redress.plans import drift, reporting

RNG = random.Random(11)
AS_OF = dt.date(2026, 8, 6)


def test_adjusted_scorecard(spark):
    pick = lambda *values: RNG.choice(values)
    rows = [(AS_OF - dt.timedelta(days=pick(0, 100, 365, 366)), pick("a", "b", "c", None), pick("Loan", "Card"),
             pick("x", None), pick("Fees", "fees"), pick(True, False, None), pick(True, False, None)) for _ in range(300)]
    rows += [(AS_OF, "alone", "Lease", None, "Fees", True, None)] * 2
    fact = spark.createDataFrame(rows, "received_date date, company_key string, product string, sub_product string, "
                                       "issue string, is_timely boolean, got_relief boolean")
    companies = spark.createDataFrame([(k, k.upper()) for k in ("a", "b", "c", "alone", "unseen")],
                                      "company_key string, company_name string")
    counted = [r for r in rows if r[1] and r[0] >= AS_OF - dt.timedelta(days=365)]
    cells = defaultdict(list)
    for r in counted:
        cells[r[2:5]].append(r)
    expected = {}
    for company in {r[1] for r in counted}:
        own, line = [r for r in counted if r[1] == company], []
        for flag in (5, 6):
            actual = sum(r[flag] is True for r in own)
            usual = sum(sum(o[flag] is True for o in cells[r[2:5]]) / len(cells[r[2:5]]) for r in own)
            line += [actual, pytest.approx(usual), pytest.approx(actual / usual) if usual else None]
        expected[company.upper()] = (len(own), *line)
    got = reporting.adjusted_scorecard(fact, companies, AS_OF).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert expected["ALONE"][1:] == (2, 2.0, 1.0, 0, 0.0, None)


def test_export_drift(spark):
    months = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(30)]
    rows = []
    for k, month in enumerate(months):
        if k == 20:
            continue  # a month without rows
        rows += [(month.replace(day=RNG.randint(1, 28)), v) for v in RNG.choices(["b", "a", "B", None], k=6)]
        rows += [(month, "steady")] * (k != 14) + [(month, "late")] * (k in (15, 29))
    held = defaultdict(Counter)
    for day, value in rows:
        held[day.replace(day=1)][value] += 1
    expected = {}
    for k, month in enumerate(months):
        own, year = held.get(month), [held.get(m, Counter()) for m in months[max(0, k - 12):k]]
        if not own or k < 3:
            continue
        before = sum(year, Counter())
        shift = sum(abs(own[v] / own.total() - before[v] / before.total()) for v in {*own, *before}) / 2
        expected[month] = (sorted(v for v in own if v and not before[v]),
                           sorted(v for v in before if v and not own[v] and len(year) == 12 and all(y[v] for y in year)),
                           pytest.approx(shift))
    staged = spark.createDataFrame(rows, "received_date date, product string")
    got = drift.export_drift(staged, months[3], ["product"]).collect()
    assert {r["month_start_date"]: tuple(r)[2:] for r in got} == expected
    assert expected[months[14]][1] == ["steady"] and "late" in expected[months[15]][0]
    # Without a year before, all values are new and there is no shift.
    first = drift.export_drift(staged, months[0], ["product"]).orderBy("month_start_date").first()
    assert first["mix_shift"] is None and "steady" in first["new_values"]


def test_expected_counts_add_up_to_actual_ones(spark, data_dir):
    scores = jobs.adjusted_scorecard(spark, str(data_dir / "sf0.01")).toPandas()
    assert scores.timely_count.sum() == pytest.approx(scores.expected_timely_count.sum())
    assert scores.relief_count.sum() == pytest.approx(scores.expected_relief_count.sum())
    found = jobs.export_drift(spark, str(data_dir / "sf0.01")).toPandas()
    assert len(found) and not found.duplicated(["column_name", "month_start_date"]).any()
