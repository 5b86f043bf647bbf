"""Tables kept in versioned buckets, committed through a manifest.

A bucketed table lives under ``root``: every write puts the new contents of
the buckets it touches into a new version folder, then appends one manifest
row per touched bucket. Readers take each bucket's newest committed version,
so a write that stops half way is invisible, replaying it is harmless, and
nothing already written is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType([
    T.StructField("bucket", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def missing_path(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def touched_buckets(rows: DataFrame, col: str) -> list:
    """Distinct bucket values of materialized rows (bounded by the bucket count)."""
    return sorted(r[0] for r in rows.select(col).distinct().collect())


class BucketedTable:
    """A table split by the values of ``bucket_col`` with versioned, committed buckets.

    Versions are numbered on from the manifest, whatever the clock says, so the
    newest committed version of a bucket is the greatest one there.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 bucket_col: str = "id_bucket", rows_per_file: int = 5_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket_col = bucket_col
        self.rows_per_file = rows_per_file

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _current(self) -> dict[str, tuple[str, int]]:
        """bucket -> (newest version, rows): one small row per bucket."""
        try:
            log = self.spark.read.schema(_MANIFEST).parquet(self.manifest_path)
            newest = log.groupBy("bucket").agg(
                F.max_by(F.struct("version", "rows"), F.col("version")).alias("v")).collect()
        except Exception as exc:
            if missing_path(exc):
                return {}
            raise
        return {r["bucket"]: (r["v"]["version"], r["v"]["rows"]) for r in newest}

    def read(self, buckets: list | None = None) -> DataFrame:
        """The committed rows (with the bucket column), optionally only of some buckets."""
        current = self._current()
        keys = current if buckets is None else [str(b) for b in buckets]
        by_version: dict[str, list[str]] = {}
        for bucket in keys:
            if bucket in current and current[bucket][1]:
                by_version.setdefault(current[bucket][0], []).append(bucket)
        out = self.spark.createDataFrame([], self.schema)
        for version, bs in sorted(by_version.items()):
            base = f"{self.root}/v={version}"
            paths = [f"{base}/{self.bucket_col}={b}" for b in sorted(bs)]
            part = (self.spark.read.schema(self.schema).option("basePath", base)
                    .parquet(*paths).select(*self.schema.fieldNames()))
            out = out.unionByName(part)
        return out

    def write(self, rows: DataFrame, touched: list) -> None:
        """Commit ``rows`` as the whole new contents of the ``touched`` buckets.

        Pass materialized rows: they are counted per bucket, then written.
        """
        last = max((v for v, _ in self._current().values()), default="0")
        version = f"{int(last.split('-')[0]) + 1:012d}-{uuid.uuid4().hex[:8]}"
        counts = {str(r[self.bucket_col]): r["count"]
                  for r in rows.groupBy(self.bucket_col).count().collect()}
        # each bucket is spread over enough files (by a deterministic row hash)
        # that no task writes more than rows_per_file rows, even for a hot bucket
        largest = max(counts.values(), default=0)
        split = max(1, -(-largest // self.rows_per_file))
        cols = self.schema.fieldNames()
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(split))
        (rows.select(*cols).repartition(max(1, len(counts)) * split, self.bucket_col, spread)
         .write.partitionBy(self.bucket_col).parquet(f"{self.root}/v={version}"))
        entries = [(str(b), version, int(counts.get(str(b), 0))) for b in touched]
        (self.spark.createDataFrame(entries, _MANIFEST).coalesce(1)
         .write.mode("append").parquet(self.manifest_path))
