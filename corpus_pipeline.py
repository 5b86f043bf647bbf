"""A pipeline from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes
every stage's result to the session's checkpoint folder and reads it again, so
a lost executor costs a stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.llm import decontamination, near_duplicates, packing, secrets, tokens, toxicity
from redress.llm.queries import toxicity_weights
from redress.operators.joins import materialize, sized_broadcast

#: Documents at least this likely to be toxic are left out.
TOXIC = 0.3
#: Bytes of the batches in which texts go to Python. Batches of a fixed number of rows would grow with the texts.
BATCH_BYTES = 4 << 20


def _limit_batches(spark: SparkSession) -> None:
    """Keep what executors hold outside the heap small; this setting of the session stays."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents; the labels in ``folder`` train the classifier."""
    _limit_batches(spark)
    weights = toxicity_weights(spark.read.parquet(f"{folder}/labels.parquet"), docs)
    return toxicity.score(docs, weights, name="_toxicity").where(F.col("_toxicity") < TOXIC).select(*docs.columns)


def _new_name(docs: DataFrame) -> str:
    """Name for a row number that no column of ``docs`` has."""
    return "_number" + "_" * max(map(len, docs.columns), default=0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    _limit_batches(spark)
    number = _new_name(docs)
    numbered = materialize(docs.withColumn(number, F.monotonically_increasing_id()))
    found = near_duplicates.near_duplicates(numbered, keep=("doc_id", number))
    leaving = materialize(found.where(~F.col("stays")).select(number))
    return numbered.join(sized_broadcast(leaving, 4_000_000), number, "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark passage."""
    _limit_batches(spark)
    passages = spark.read.parquet(f"{folder}/benchmark.parquet")
    number = _new_name(docs)
    numbered = docs.withColumn(number, F.xxhash64("doc_id", "text"))
    found = materialize(decontamination.find_passages(numbered, passages, keep=(number,)).select(number).distinct())
    return numbered.join(sized_broadcast(found, 4_000_000), number, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    found = secrets.find_secrets(docs)
    return found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets"))).select(
        *[c for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    _limit_batches(spark)
    pieces = packing.token_pieces(docs, tokens.vocabulary_file())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
