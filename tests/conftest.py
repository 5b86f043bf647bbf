"""Shared fixtures: a local session, the test-data folders, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

TABLES = ["complaint_export", "complaint_revisions", "product_groups", "state_population",
          "name_overrides"]


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("redress-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="redress-test-ckpt-"))
    yield session
    session.stop()


def duck_frame(folder: Path, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm(v, as_date: bool = False):
    import pandas as pd
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if as_date and hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().date().isoformat()
    if as_date and isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_pandas(pdf, columns, date_cols=()):
    flags = [c in date_cols for c in columns]
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x, f) for x, f in zip(rec, flags)))
    return out


def rows_of_spark(df):
    cols = df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, duck_pdf):
    """Same columns and the same multiset of rows (floats to 9 decimals)."""
    cols = spark_df.columns
    assert list(duck_pdf.columns) == cols, (list(duck_pdf.columns), cols)
    left = sorted(rows_of_spark(spark_df), key=_key)
    dates = {f.name for f in spark_df.schema.fields if f.dataType.simpleString() == "date"}
    right = sorted(rows_of_pandas(duck_pdf, cols, dates), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
