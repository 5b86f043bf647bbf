"""Stored tables that a small batch changes by a small write.

A commit adds one folder with its new rows and appends one row to a manifest.
Nothing already written is touched, so a write costs what its batch costs; a
write that stops half way stays invisible. Readers put the current rows
together from all commits. Compaction writes those rows into one new folder,
after which readers leave the older folders alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.sources.buckets import missing_path

_MANIFEST = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("replaces_keys", T.BooleanType()),
    T.StructField("whole", T.BooleanType()),  # holds all rows of the commits before it
])
_COMMIT = "_commit"


class DeltaTable:
    """A table under ``root`` to which commits append rows, or whose rows of some keys they replace.

    One writer at a time. Repeating a ``replace`` changes nothing; repeating an
    ``append`` repeats its rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "complaint_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def _commits(self) -> list:
        """Manifest rows from the newest whole commit on: a row for each batch since the last compaction."""
        try:
            log = self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/_manifest")
            whole = log.where("whole").agg(F.max("number")).first()[0] or 0
        except Exception as exc:
            if missing_path(exc):
                return []
            raise
        return log.where(F.col("number") >= whole).orderBy("number").collect()

    def _commit(self, rows: DataFrame, keys: DataFrame | None = None, whole: bool = False) -> None:
        number = max((c["number"] for c in self._commits()), default=0) + 1
        folder = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        stamp = F.lit(number).cast("long").alias(_COMMIT)
        rows.select(*self.schema.fieldNames(), stamp).write.parquet(f"{self.root}/{folder}/rows")
        if keys is not None:
            keys.select(self.key, stamp).distinct().write.parquet(f"{self.root}/{folder}/keys")
        entry = self.spark.createDataFrame([(number, folder, keys is not None, whole)], _MANIFEST)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")

    def append(self, rows: DataFrame) -> None:
        self._commit(rows)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Give each key in ``keys`` the rows that ``rows`` has for it, or none."""
        self._commit(rows, keys)

    def read(self) -> DataFrame:
        """Current rows. Only keys replaced since the last compaction have to be joined."""
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        stamped = T.StructType([*self.schema.fields, T.StructField(_COMMIT, T.LongType())])
        rows = self.spark.read.schema(stamped).parquet(*[f"{self.root}/{c['folder']}/rows" for c in commits])
        replaced = [f"{self.root}/{c['folder']}/keys" for c in commits if c["replaces_keys"]]
        if replaced:
            keys = self.spark.read.schema(T.StructType([self.schema[self.key], stamped[_COMMIT]])).parquet(*replaced)
            newest = keys.groupBy(F.col(self.key).alias("_key")).agg(F.max(_COMMIT).alias("_newest"))
            rows = rows.join(newest, F.col(self.key).eqNullSafe(F.col("_key")), "left").where(
                F.coalesce(F.col(_COMMIT) >= F.col("_newest"), F.lit(True)))
        return rows.select(*self.schema.fieldNames())

    def compact(self, distinct: bool = False) -> None:
        """Write the current rows, with ``distinct`` each once, as one commit that stands for all before it."""
        self._commit(self.read().distinct() if distinct else self.read(), whole=True)
