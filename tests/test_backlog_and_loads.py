"""Backlog, closing times and load log against a day-by-day simulation of made-up revisions."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import defaultdict

import pytest

from conftest import rows_of_spark
from redress.config import UTC
from redress.plans import backlog, revisions
from redress.sources.tables import EXPORT_COLUMNS, REVISION_COLUMNS

FIRST, LAST = dt.date(2026, 8, 7), dt.date(2026, 8, 14)
RNG = random.Random(5)


def made_up(schema, **values) -> tuple:
    row = {f.name: None for f in schema.fields} | {"issue": "x", "company": "Acme", "submitted_via": "Web"} | values
    return tuple(row[f.name] for f in schema.fields)


def complaint(schema, key, **more) -> tuple:
    return made_up(schema, complaint_id=key, product=RNG.choice(["Loan", " Loan ", "Card", " "]),
                   company_response_to_consumer=RNG.choice(["In progress", "In progress ", "Closed", None]),
                   date_received=dt.datetime(2026, 8, RNG.randint(1, 6), RNG.randint(0, 23), tzinfo=UTC), **more)


EXPORT = [complaint(EXPORT_COLUMNS, k) for k in [*range(40), 3, 3, None]]
REVISIONS = [complaint(REVISION_COLUMNS, RNG.randint(0, 50), exported_at=dt.datetime(2026, 8, RNG.choice([5, *range(7, 17)]), RNG.choice([0, 9, 23]), tzinfo=UTC))
             for _ in range(150)]
REVISIONS += REVISIONS[:10]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(EXPORT, EXPORT_COLUMNS), spark.createDataFrame(REVISIONS, REVISION_COLUMNS)


def versions() -> list[dict]:
    named = lambda rows, schema: [dict(zip(schema.fieldNames(), r)) | {"_": r} for r in rows]
    return [r for r in [*named(EXPORT, EXPORT_COLUMNS), *named(REVISIONS, REVISION_COLUMNS)] if r["complaint_id"] is not None]


def open_at_end(day: dt.date) -> set[int]:
    """Ids of which a latest version by the end of the day is in progress."""
    known = defaultdict(lambda: defaultdict(list))
    for r in versions():
        at = r.get("exported_at")
        if at is None or at.date() <= day:
            known[r["complaint_id"]][at or dt.datetime.min.replace(tzinfo=UTC)].append(r)
    return {k for k, points in known.items()
            if any((r["company_response_to_consumer"] or "").strip() == "In progress" for r in points[max(points)])}


def products_of_ids() -> dict[int, str | None]:
    names = defaultdict(set)
    for r in versions():
        names[r["complaint_id"]].add(r["product"].strip() or None)
    return {k: min(v - {None}, default=None) for k, v in names.items()}


DAYS = [FIRST + dt.timedelta(days=k) for k in range(-1, (LAST - FIRST).days + 1)]


def test_burndown_matches_a_simulation_of_every_day(tables):
    product, states = products_of_ids(), {d: open_at_end(d) for d in DAYS}
    expected = []
    for p in {product[k] for ids in states.values() for k in ids}:
        for before, day in zip(DAYS, DAYS[1:]):
            a, b = ({k for k in states[d] if product[k] == p} for d in (before, day))
            expected.append((day.isoformat(), p, len(a), len(b - a), len(a - b), len(b)))
    got = backlog.backlog_burndown(backlog.open_changes(*tables, FIRST), FIRST, LAST)
    assert got.columns == ["day", "product", "open_at_start", "opened", "closed", "open_at_end"]
    assert sorted(rows_of_spark(got), key=str) == sorted(expected, key=str)


def test_closing_times_match_a_simulation(tables):
    product, states = products_of_ids(), {d: open_at_end(d) for d in DAYS}
    received = defaultdict(lambda: dt.date.max)
    for r in versions():
        received[r["complaint_id"]] = min(received[r["complaint_id"]], r["date_received"].date())
    watched = defaultdict(list)
    for k in set().union(*states.values()):
        since = next(d for d in DAYS if k in states[d])
        closed = next((d for d in DAYS if d > since and k not in states[d]), None)
        watched[product[k]].append(((since - received[k]).days, ((closed or LAST) - received[k]).days, closed is not None))
    expected = []
    for p, rows in watched.items():
        total = 0.0
        for age in sorted({end for _, end, closes in rows if closes}):
            closing = sum(closes and end == age for _, end, closes in rows)
            at_risk = sum(entry < age <= end for entry, end, _ in rows)
            total += closing / at_risk
            expected.append((p, age, closing, at_risk, round(math.exp(-total), 9)))
    got = backlog.time_to_close(backlog.open_changes(*tables, FIRST), LAST)
    assert sorted(rows_of_spark(got), key=str) == sorted(expected, key=str)


def plain_log() -> list[tuple]:
    """Effects of each export from the sets of distinct rows that each complaint has in it."""
    shared = [c for c in REVISION_COLUMNS.fieldNames() if c != "exported_at"]
    sets = defaultdict(lambda: defaultdict(set))
    for r in versions():
        sets[r["complaint_id"]][r.get("exported_at")].add(tuple(r[c] for c in shared))
    log = defaultdict(lambda: [0, 0, 0, 0, 0])
    for points in sets.values():
        order = sorted(points, key=lambda at: (at is not None, at))
        for before, at in zip([None, *order], order):
            if at is not None:
                effect = 2 if order[0] == at else 4 if points[before] == points[at] else 3
                for place, more in ((0, len(points[at])), (1, 1), (effect, 1)):
                    log[at][place] += more
    return sorted((at.replace(tzinfo=None).isoformat(), *counts) for at, counts in log.items())


def test_load_log_is_the_same_however_exports_arrive(spark, tables):
    export, later = tables
    rows = list(REVISIONS)
    RNG.shuffle(rows)
    folder = tempfile.mkdtemp(prefix="redress-test-")
    revisions.LoggedStore(spark, folder).initialize(export)
    for part in (rows[:60], rows[60:], rows[:30]):  # late and split, then some again; each run finds the store anew
        revisions.LoggedStore(spark, folder).apply(spark.createDataFrame(part, REVISION_COLUMNS))
    store = revisions.LoggedStore(spark, folder)
    merged = sorted(rows_of_spark(revisions.merge_revisions(export, later)), key=str)
    for _ in range(2):
        assert sorted(rows_of_spark(store.load_log())) == plain_log()
        assert sorted(rows_of_spark(store.read()), key=str) == merged
        store.compact()
    assert store.applied().count() == len({r[1] for r in REVISIONS})


def test_a_load_that_stopped_before_its_log_is_finished_by_the_next_run(spark, tables):
    export, later = tables
    store = revisions.LoggedStore(spark, tempfile.mkdtemp(prefix="redress-test-"))
    store.initialize(export)
    revisions.ComplaintStore.apply(store, later)  # as if the run ended once the rows were written
    store.apply(later)
    assert sorted(rows_of_spark(store.load_log())) == plain_log()


def test_a_small_batch_writes_a_small_file(spark, tables):
    export, later = tables
    folder = tempfile.mkdtemp(prefix="redress-test-")
    store = revisions.ComplaintStore(spark, folder)
    store.initialize(export)
    files = lambda: {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True)
                     .option("pathGlobFilter", "part-*").load(f"{folder}/records").select("path").collect()}
    before = files()
    store.apply(later.limit(1))
    assert before < files() and len(files() - before) <= 3  # rows and the manifest's entry
