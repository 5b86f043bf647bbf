"""Column functions on small rows built here, including awkward values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from redress.functions import (clean_text, days_between, is_weekend, normalize_state,
                               per_capita, round_half_away, share_of, surrogate_key, utc_date)


def test_trim_removes_unicode_spaces_but_not_tabs(spark):
    df = spark.createDataFrame([(" Acme　",), ("\tAcme\t",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["Acme", "\tAcme\t", None, None]


def test_state_normalisation(spark):
    rows = [(" ca ",), ("None",), ("United States Minor Outlying Islands",), ("",), (None,),
            ("qx",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(normalize_state("s")).collect()]
    assert got == ["CA", None, "UM", None, None, "QX"]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
        assert df.select(F.to_date("t")).first()[0] == dt.date(2023, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_days_between_is_signed_and_null_safe(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 20), dt.date(2024, 1, 19)),
                                (dt.date(2024, 3, 1), None)], "a date, b date")
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [-1, None]


def test_weekend_uses_saturday_and_sunday(spark):
    days = [dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(is_weekend("d")).collect()] == [True, True, False]


def test_surrogate_key_is_null_safe_and_injective(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a-b", "c"), ("a", "b-c")],
                               "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 4
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_share_of_counts_null_as_false(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    assert abs(df.agg(share_of("f")).first()[0] - 1 / 3) < 1e-12


def test_per_capita_rounds_and_guards(spark):
    df = spark.createDataFrame([(201, 20_000_000), (5, None), (3, 0), (1, 800_000)],
                               "n long, pop int")
    got = [r[0] for r in df.select(per_capita("n", "pop")).collect()]
    assert got == [1.0, None, None, 0.13]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [0.13, -0.13, 2.5]
