"""Run parameters and session helpers."""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = dt.timezone.utc


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


@dataclasses.dataclass(frozen=True)
class BuildConfig:
    """Parameters of one warehouse run.

    The clock is injected: ``as_of`` stands for "today" everywhere the
    warehouse needs a current date, so a run is repeatable.
    """

    start_date: dt.date = dt.date(2020, 1, 1)
    as_of: dt.date = dt.date(2026, 8, 6)
    # Trailing window of the development target; None builds everything.
    lookback_days: int | None = None
    # Load stamp written on every raw row.
    loaded_at: dt.datetime = dt.datetime(2026, 8, 6, tzinfo=UTC)
    scorecard_days: int = 365
    # Largest dimension (in rows) that joins may broadcast; larger ones shuffle.
    max_broadcast_rows: int = 2_000_000

    @property
    def start_ts(self) -> dt.datetime:
        return _utc_midnight(self.start_date)

    def days_before_as_of(self, days: int) -> dt.date:
        return self.as_of - dt.timedelta(days=days)

    def with_(self, **changes) -> "BuildConfig":
        return dataclasses.replace(self, **changes)


def session(app_name: str = "redress", master: str | None = None,
            shuffle_partitions: int | None = None) -> SparkSession:
    """Build or fetch a session configured for the warehouse.

    UTC session time zone, adaptive execution with skew handling, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from the SparkContext or from ``spark.checkpoint.dir``. Work that cuts
    lineage or publishes tables lives under it, so it must be a folder every
    executor can reach. Only a session on a local master, whose executor shares
    the driver's disk, gets a new temporary folder where none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="redress-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder shared by the cluster")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's written tables, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/redress/{purpose}-{uuid.uuid4().hex[:12]}"
