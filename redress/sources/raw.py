"""Loading the landed export into the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.sources.publish import Publisher, read_published

NARRATIVE = "consumer_complaint_narrative"
RAW_TABLE = "complaints"


def raw_from_export(export: DataFrame, loaded_at: dt.datetime | None = None,
                    limit: int | None = None) -> DataFrame:
    """The raw table's rows: every export column but the narrative, plus ``_loaded_at``.

    Values are unchanged: nothing is trimmed or cast, repeated rows and NULL ids
    stay. ``limit`` (absent or 0 for none) keeps any n rows, for quick runs.
    ``loaded_at`` defaults to the current time.
    """
    if NARRATIVE not in export.columns:
        raise ValueError(f"the export has no {NARRATIVE!r} column; is it the right file?")
    df = export.drop(NARRATIVE)
    if limit:
        df = df.limit(int(limit))
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return df.withColumn("_loaded_at", stamp)


def ingest_export(spark: SparkSession, export: DataFrame, root: str,
                  loaded_at: dt.datetime | None = None,
                  limit: int | None = None) -> tuple[DataFrame, int]:
    """Replace the raw table under ``root/raw`` with the export and count it.

    The namespace folder is created if needed. The table is written into a new
    build folder and published only once complete, so a rerun after a stop
    leaves exactly one complete copy. Returns the published table and its
    row count.
    """
    publisher = Publisher(spark, f"{root.rstrip('/')}/raw")
    written = publisher.write(RAW_TABLE, raw_from_export(export, loaded_at, limit))
    rows = written.count()
    publisher.publish()
    return read_published(spark, f"{root.rstrip('/')}/raw", RAW_TABLE), rows
