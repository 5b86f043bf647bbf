"""Toxicity scores by logistic regression on hashed word features.

A text's features are its words, pairs of neighbouring words and pairs with
one word between, each hashed into ``2 ** BITS`` slots and counted as present
or not. The weights are trained by follow-the-regularised-leader: every slot
has its own learning rate, and the L1 penalty leaves most weights at zero, so
the model is small enough for every task to hold.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.llm import textscan as ts

BITS = 20
_SKIP = np.uint64(0xC2B2AE3D27D4EB4F)


def features(run: ts.Run) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features of a run and the texts they belong to, with repeats."""
    data = ts.LOWER[run.data]
    found = ts.words(ts.Run(run.first, data, run.offsets), ts.NOT_ALNUM)
    hashes = ts.range_hashes(data, found.starts, found.ends)
    slots, rows = [hashes], [found.rows]
    for gap, factor in ((1, ts._BASE), (2, _SKIP)):
        same = found.rows[:-gap] == found.rows[gap:]
        slots.append(ts.mix(hashes[:-gap] * factor + hashes[gap:])[same])
        rows.append(found.rows[gap:][same])
    return (np.concatenate(slots) >> np.uint64(64 - BITS)).astype(np.uint32), np.concatenate(rows)


@dataclasses.dataclass(frozen=True)
class Settings:
    """Learning rates, penalties and passes of the training."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    passes: int = 4


def train(examples: list[tuple[np.ndarray, int]], settings: Settings = Settings()) -> np.ndarray:
    """Weights for each slot and, at the end, the constant; examples are (slots, 0 or 1)."""
    z, n = np.zeros(2 ** BITS + 1), np.zeros(2 ** BITS + 1)

    def weights(at):
        own = z[at]
        rate = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        penalty = np.where(at == 2 ** BITS, 0.0, settings.l1)
        return np.where(np.abs(own) > penalty, (np.sign(own) * penalty - own) / rate, 0.0)

    for _ in range(settings.passes):
        for slots, label in examples:
            at = np.append(slots, np.uint32(2 ** BITS))
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            squares = n[at] + error * error
            z[at] += error - (np.sqrt(squares) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = squares
    return weights(np.arange(2 ** BITS + 1))


def fit(labelled: DataFrame, text: str = "text", label: str = "label",
        settings: Settings = Settings()) -> np.ndarray:
    """Train on ``labelled``, which has to be a bounded sample: one task learns from its features.

    Rows with a null label are left out. The order of the rows doesn't matter.
    Without rows every text scores one half.
    """
    def hashed(batches):
        for batch in batches:
            slots, labels = [], batch.column(1).to_pylist()
            for run in ts.runs(batch.column(0)):
                at, rows = features(run)
                for row in range(run.size):
                    slots.append(np.unique(at[rows == row]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.binary()), pa.array(labels, pa.int32())],
                                             names=["slots", "label"])

    def learn(batches):
        # Views of the batches, so that the sample is held once.
        rows = [(np.frombuffer(slots.as_buffer() or b"", np.uint32), label.as_py())
                for b in batches for slots, label in zip(b.column(0), b.column(1))]
        rows.sort(key=lambda r: (hash_order(r[0]), r[1]))
        found = train(rows, settings)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(found[used])], names=["slot", "weight"])

    sample = labelled.where(F.col(label).isNotNull()).select(
        F.coalesce(text, F.lit("")), (F.col(label) > 0).cast("int"))
    learned = (sample.mapInArrow(hashed, "slots binary, label int").repartition(1)
               .mapInArrow(learn, "slot long, weight double").collect())  # at most 2 ** BITS + 1 rows
    out = np.zeros(2 ** BITS + 1, np.float32)
    for slot, weight in learned:
        out[slot] = weight
    return out


def hash_order(slots: np.ndarray) -> int:
    """A fixed but arbitrary order of examples, so that labels don't come in blocks."""
    return int(ts.mix(np.array([slots.sum(dtype=np.uint64) + np.uint64(len(slots))]))[0])


def score_run(run: ts.Run, weights: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Scores of the texts of a run; ``used`` marks the slots with a weight."""
    slots, rows = features(run)
    hit = used[slots]
    keys = np.unique(rows[hit].astype(np.int64) << BITS | slots[hit])
    sums = np.bincount(keys >> BITS, weights[keys & (2 ** BITS - 1)], minlength=run.size) + weights[-1]
    return 1 / (1 + np.exp(-sums))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``, the estimated probability that a whole text is toxic.

    A null or empty text gets the constant's probability. A column of that name
    is replaced; all other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in docs.columns if c != name]

    def add(batches):
        weights = shared.value
        used = weights[:-1] != 0
        for batch in batches:
            scores = [score_run(run, weights, used) for run in ts.runs(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*kept, name])

    chosen = docs.select(*kept, F.col(text).alias("_text"))
    return chosen.mapInArrow(add, docs.select(*kept).schema.add(name, "double"))


def sample_labels(labels: DataFrame, docs: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id: (text, label).

    Rows without an id or label are left out. Of several labels or texts for an
    id the greatest counts.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.max("text").alias("text")).select("text", "label"))
