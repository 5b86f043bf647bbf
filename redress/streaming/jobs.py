"""Continuous ingest, live daily counts and streamed revision upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from redress.config import BuildConfig
from redress.operators import materialize
from redress.plans.revisions import ComplaintStore
from redress.sources.buckets import BucketedTable, touched_buckets
from redress.plans.staging import stage_complaints
from redress.sources.raw import raw_from_export
from redress.sources.tables import EXPORT_COLUMNS, REVISION_COLUMNS


def _landed(spark: SparkSession, landing: str, schema: T.StructType, pattern: str,
            files_per_trigger: int | None) -> DataFrame:
    """Exports under ``landing`` named like ``pattern``: single files or folders of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing.rstrip('/')}/{pattern}")


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_ingest(spark: SparkSession, landing: str, raw_path: str, checkpoint: str,
                 pattern: str = "complaint_export*.parquet",
                 files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Ingest export files as they land into the raw table, exactly once.

    Each micro-batch drops the narrative and is stamped with its batch time.
    Spark's file sink commits every batch in its metadata log under
    ``raw_path``, and readers of that path see committed batches only, so a
    batch replayed after a restart is neither lost nor doubled.
    """
    stream = _landed(spark, landing, EXPORT_COLUMNS, pattern, files_per_trigger)
    writer = (raw_from_export(stream).writeStream.format("parquet")
              .option("path", raw_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


RAW_SCHEMA = T.StructType(
    [f for f in EXPORT_COLUMNS.fields if f.name != "consumer_complaint_narrative"]
    + [T.StructField("_loaded_at", T.TimestampType())])


def read_stream_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The raw table written by ``start_ingest`` (committed batches only, possibly none)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*columns)


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily counts written by ``start_daily_counts``."""
    return BucketedTable(spark, path, DAILY_COUNT_SCHEMA, "month").read() \
        .select(*DAILY_COUNT_COLUMNS)


DAILY_COUNT_COLUMNS = ["received_date", "product", "complaint_count", "timely_count"]
DAILY_COUNT_SCHEMA = T.StructType([
    T.StructField("received_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("complaint_count", T.LongType()),
    T.StructField("timely_count", T.LongType()),
    T.StructField("month", T.DateType()),
])


def start_daily_counts(spark: SparkSession, landing: str, counts_path: str, checkpoint: str,
                       cfg: BuildConfig = BuildConfig(),
                       pattern: str = "complaint_export*.parquet",
                       files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain daily complaint counts per product as the export streams in.

    Rows are cleaned as in staging and counted in a stateful aggregate with no
    watermark, so late rows still update their own day. Each micro-batch's
    updated keys replace their rows in the stored table, which is partitioned
    by month; each batch commits new versions of only the months it touched.
    """
    stream = _landed(spark, landing, EXPORT_COLUMNS, pattern, files_per_trigger)
    staged = stage_complaints(raw_from_export(stream, cfg.loaded_at), cfg)
    counts = staged.groupBy("received_date", "product").agg(
        F.count(F.lit(1)).alias("complaint_count"),
        F.count_if(F.col("is_timely_response") == F.lit("Yes")).alias("timely_count"))

    table = BucketedTable(spark, counts_path, DAILY_COUNT_SCHEMA, "month")

    def merge_batch(updated: DataFrame, batch_id: int) -> None:
        updated = materialize(updated.withColumn("month", F.trunc("received_date", "month")))
        touched = [str(m) for m in touched_buckets(updated, "month")]
        if not touched:
            return
        current = table.read(touched).alias("c")
        kept = current.join(updated.alias("u"),
                            (F.col("c.received_date") == F.col("u.received_date"))
                            & F.col("c.product").eqNullSafe(F.col("u.product")), "left_anti")
        merged = kept.select(*DAILY_COUNT_SCHEMA.fieldNames()).unionByName(
            updated.select(*DAILY_COUNT_SCHEMA.fieldNames()))
        table.write(materialize(merged), touched)

    return _start(counts, merge_batch, checkpoint, "update", available_now)


def start_revision_upsert(spark: SparkSession, landing: str, store: ComplaintStore,
                          checkpoint: str, pattern: str = "complaint_revisions*.parquet",
                          files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Apply revision exports as a stream to the stored complaint records.

    Each micro-batch is upserted keeping the latest version per id, so late or
    repeated deliveries never replace a newer version.
    """
    stream = _landed(spark, landing, REVISION_COLUMNS, pattern, files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch)

    return _start(stream, upsert, checkpoint, "append", available_now)
