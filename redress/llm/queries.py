"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.llm import (byte_pairs, decontamination, fill_in_middle, frames, language, language_model, near_duplicates,
                         packing, quality, secrets, sharding, tokens, toxicity)
from redress.operators.joins import materialize


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """True for documents whose id falls into the fold that training must not see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts, whether it fails outright, and whether it is kept."""
    counted = materialize(quality.text_counts(_read(spark, folder, "documents")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality.quality_posterior(counted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", "votes")


def equal_byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return sharding.shard_by_bytes(rows, "size", F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and the places of all."""
    found = secrets.find_secrets(_read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.spans_text(F.col("known")), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def toxicity_weights(labels: DataFrame, docs: DataFrame, rows: int = 12_000):
    """Weights learned from at most ``rows`` labelled documents outside the held-out fold."""
    return toxicity.fit(toxicity.sample_labels(labels.where(~held_out(4, 2)), docs, "toxic", rows))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every whole document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    weights = toxicity_weights(_read(spark, folder, "labels"), docs)
    return toxicity.score(docs, weights, name="score").select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, folder: str, rows_per_language: int = 2_000) -> DataFrame:
    """Language of every whole document, learned from a sample of each language."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(language.sample_texts(docs.where(~held_out(5, 0)), rows_per_language))
    return language.predict(docs.drop("lang"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", F.col("confidence").alias("score"), "reliable")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of the documents not held out."""
    docs = _read(spark, folder, "documents")
    scored = language_model.score(docs, ~held_out(7, 2))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into as few sequences as best fit needs."""
    pieces = packing.token_pieces(_read(spark, folder, "documents"), tokens.vocabulary_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(digests)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark passages, with the place and distance of each."""
    return decontamination.find_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def middles_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents rearranged for filling in the middle, and of the texts rebuilt from them."""
    stored = fill_in_middle.store(_read(spark, folder, "documents").select("doc_id", "text"))
    made = fill_in_middle.fill_in_middle(stored)
    kept = [c for c in made.columns if c != "output"]

    def digests(batches):
        for batch in batches:
            outputs, forms = batch["output"], batch["form"].to_pylist()
            pairs = [(frames.digest(o := output.as_py()), frames.digest(fill_in_middle.restore(o, form)))
                     for output, form in zip(outputs, forms)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1))],
                names=[*kept, "output_sha256", "restored_sha256"])

    schema = made.select(*kept).schema.add("output_sha256", "string").add("restored_sha256", "string")
    return made.select(*kept, "output").mapInArrow(digests, schema).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the bytes that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.MULTILINGUAL)
    encoded = byte_pairs.encode(_read(spark, folder, "documents").select("doc_id", "text"), path)
    ids = F.col("tokens.ids")
    counted = encoded.withColumn("n_tokens", F.size(ids).cast("long")).withColumn(
        "ids_sha256", F.sha2(F.array_join(ids.cast("array<string>"), ","), 256))
    return byte_pairs.decode(counted, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
