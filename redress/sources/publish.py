"""Publishing whole builds atomically.

Every run writes its tables into a new build folder. Only after all of them
are written (and checked) does it append one row to the ``_published`` log.
Readers take the newest published build, or one that they choose, so a stopped
run leaves the previous build readable, and a rerun writes a fresh folder
instead of adding rows to a half-written one. Builds are numbered on from the
log, whatever the clock says.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.sources.buckets import missing_path

_LOG_SCHEMA = T.StructType([
    T.StructField("build_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("number", T.LongType()),
    T.StructField("source", T.StringType()),
])


class Publisher:
    """Writes the tables of one build and publishes them together.

    ``source`` names what the build was made from (see ``source_id``), so that
    later runs over the same input can find it.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = source
        self.build_id = uuid.uuid4().hex
        self.folder = f"{self.root}/builds/{self.build_id}"
        self.tables: list[str] = []
        self._lock = threading.Lock()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this build and return it read back."""
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        with self._lock:
            self.tables.append(name)
        return self.spark.read.parquet(self.path(name))

    def publish(self) -> str:
        """Make this build the one readers see."""
        log = published_builds(self.spark, self.root)
        last = 0 if log is None else log.agg(F.max("number")).first()[0] or 0
        row = [(self.build_id, dt.datetime.now(dt.timezone.utc), list(self.tables), last + 1, self.source)]
        (self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_published"))
        return self.build_id


def published_builds(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of published builds under ``root``, or None before the first one."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_published")
    except Exception as exc:
        if missing_path(exc):
            return None
        raise


def latest_build(spark: SparkSession, root: str, *tables: str, source: str | None = None) -> str | None:
    """Id of the newest published build under ``root`` that holds ``tables``, or None.

    With ``source``, only builds made from it count.
    """
    log = published_builds(spark, root)
    if log is None:
        return None
    for table in tables:
        log = log.where(F.array_contains("tables", table))
    if source is not None:
        log = log.where(F.col("source") == source)
    newest = F.struct(F.coalesce("number", F.lit(0)), "published_at")
    return log.agg(F.max_by("build_id", newest)).first()[0]


def read_build(spark: SparkSession, root: str, build_id: str, name: str) -> DataFrame:
    """Table ``name`` of one build, newest or not."""
    return spark.read.parquet(f"{root.rstrip('/')}/builds/{build_id}/{name}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published build under ``root``."""
    build = latest_build(spark, root, name)
    if build is None:
        raise FileNotFoundError(f"no published build under {root}")
    return read_build(spark, root, build, name)


def source_id(spark: SparkSession, paths: list[str], settings: object = None) -> str:
    """Digest of the files under ``paths`` (names, sizes and times, not contents) and of ``settings``.

    Any file that is added, removed or written again changes it.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((*map(str, found), settings)).encode()).hexdigest()
