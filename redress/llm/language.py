"""Language of a text from averaged subword embeddings.

Every stretch of three and of four bytes within and around words is hashed to
an embedding; a text is the average of its embeddings, and a linear softmax
names the language. Both are trained by stochastic gradient descent on short
stretches of labelled texts. Because the classifier is linear, embeddings and
softmax fold into one table of scores for each bucket and language, which is
all that predicting needs. Confidences are calibrated on whole texts set aside,
as is the confidence below which a prediction should be rejected.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from redress.llm import textscan as ts

BITS = 16
DIMENSIONS = 16
STRETCH = 120
UNKNOWN = "und"
SLICES = 64  # of the documents, in which training texts are first chosen
_FOLD = np.where(ts.NOT_ALNUM | np.isin(np.arange(256), list(b"0123456789")), 32, ts.LOWER).astype(np.uint32)


def buckets(data: np.ndarray) -> np.ndarray:
    """Buckets of the three- and four-byte stretches that start at each byte: shape (2, n - 3)."""
    d = _FOLD[data]
    if len(d) < 4:
        return np.zeros((2, 0), np.uint32)
    three = d[:-3] << np.uint32(16) | d[1:-2] << np.uint32(8) | d[2:-1]
    four = three << np.uint32(8) | d[3:]
    shift = np.uint32(32 - BITS)
    return np.stack([(three + np.uint32(1)) * np.uint32(0x9E3779B1) >> shift, (four ^ np.uint32(0x55555555)) * np.uint32(0x85EBCA6B) >> shift])


@dataclasses.dataclass(frozen=True)
class Model:
    """``scores``: of each bucket for each language; ``reject_below``: least reliable confidence."""

    languages: tuple[str, ...]
    scores: np.ndarray
    constant: np.ndarray
    sharpness: float
    reject_below: float

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = (means + self.constant) * self.sharpness
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)


def train(texts: list[bytes], labels: list[str], passes: int = 3, rate: float = 0.5, seed: int = 7) -> Model:
    """Train on four fifths of the texts, calibrate on the rest."""
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    if not languages:
        return Model((UNKNOWN,), np.zeros((2 ** BITS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    truth = np.array([languages.index(x) for x in labels])
    padded = [buckets(np.frombuffer(b" " + t + b"   ", np.uint8)) for t in texts]
    aside = rng.random(len(texts)) < 0.2
    aside[[int(np.flatnonzero(truth == k)[0]) for k in range(len(languages))]] = False
    embeddings = rng.normal(0, 0.1, (2 ** BITS, DIMENSIONS))
    softmax, constant = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    own = np.flatnonzero(~aside)
    steps, done = passes * len(own), 0
    for _ in range(passes):
        for i in rng.permutation(own):
            found = padded[i]
            at = int(rng.integers(0, max(1, found.shape[1] - STRETCH)))
            part = found[:, at:at + STRETCH].ravel()
            hidden = embeddings[part].mean(0)
            logits = hidden @ softmax + constant
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[truth[i]] -= 1
            step = rate * (1 - done / steps)
            change = softmax @ error
            softmax -= step * np.outer(hidden, error)
            constant -= 0.1 * step * error
            np.subtract.at(embeddings, part, step * 10 / len(part) * change)
            done += 1
    model = Model(languages, (embeddings @ softmax).astype(np.float32), constant, 1.0, 0.0)
    check = np.flatnonzero(aside) if aside.any() else own
    means = np.concatenate([averages(run, model) for run in ts.runs(pa.array([texts[i] for i in check], pa.binary()))])
    options = [(-np.log(dataclasses.replace(model, sharpness=s).probabilities(means)[np.arange(len(check)), truth[check]]
                        + 1e-12).mean(), s) for s in np.geomspace(0.1, 10, 25)]
    model = dataclasses.replace(model, sharpness=float(min(options)[1]))
    found = model.probabilities(means)
    order = np.argsort(-found.max(1))
    right = (found.argmax(1) == truth[check])[order]
    good = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= 0.99)
    reject = float(found.max(1)[order][good[-1]]) if len(good) else 1.0
    return dataclasses.replace(model, reject_below=reject)


def sample_texts(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """At most so many documents of each language, chosen by a hash: (text, lang).

    Documents without an id or language are left out; of several texts for an
    id and language the greatest counts. Ids are first chosen within slices of
    the documents, so that no task ranks all of a frequent language, and only
    the chosen texts are moved.
    """
    hashed = F.xxhash64("doc_id")
    ids = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang").distinct()
    for part in (["lang", F.pmod(hashed, F.lit(SLICES))], ["lang"]):
        rank = F.row_number().over(W.partitionBy(*part).orderBy(hashed, "doc_id"))
        ids = ids.withColumn("_rank", rank).where(F.col("_rank") <= rows_per_language).drop("_rank")
    return (docs.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"], "left_semi")
            .groupBy("doc_id", "lang").agg(F.max("text").alias("text")).select("text", "lang"))


def fit(sample: DataFrame) -> Model:
    """Train on ``sample(text, lang)``, which has to be bounded: one task learns from it."""
    def learn(batches):
        rows = sorted({r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist()) if r[0]})
        m = train([t.encode() for t, _ in rows], [x for _, x in rows])
        yield pa.RecordBatch.from_pylist([{
            "languages": list(m.languages), "scores": m.scores.tobytes(), "constant": m.constant.tolist(),
            "sharpness": m.sharpness, "reject_below": m.reject_below}])

    kind = "languages array<string>, scores binary, constant array<double>, sharpness double, reject_below double"
    row = sample.select("text", "lang").repartition(1).mapInArrow(learn, kind).first()
    if row is None:
        return train([], [])
    names = tuple(row["languages"])
    return Model(names, np.frombuffer(row["scores"], np.float32).reshape(-1, len(names)),
                 np.array(row["constant"]), row["sharpness"], row["reject_below"])


def averages(run: ts.Run, model: Model) -> np.ndarray:
    """Average scores of each whole text for each language."""
    means = np.zeros((run.size, len(model.languages)))
    lengths = np.diff(run.offsets)
    full = np.flatnonzero(lengths >= 4)
    if len(full):
        found = buckets(run.data)
        inside = np.ones(found.shape[1], bool)  # stretches that don't reach into the next text
        for back in (1, 2, 3):
            inside[np.clip(run.offsets[1:-1] - back, 0, found.shape[1] - 1)] = False
        total = (model.scores[found[0]] + model.scores[found[1]]) * inside[:, None]
        means[full] = np.add.reduceat(total, run.offsets[full], axis=0, dtype=np.float64)
        means[full] /= (2 * (lengths[full] - 3))[:, None]
    for row in np.flatnonzero((lengths > 0) & (lengths < 4)):
        text = run.data[run.offsets[row]:run.offsets[row + 1]]
        means[row] = model.scores[buckets(np.concatenate([[32], text, [32, 32, 32]]).astype(np.uint8)).ravel()].mean(0)
    return means


def predict_run(run: ts.Run, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Most probable language of each text and its probability."""
    found = model.probabilities(averages(run, model))
    return found.argmax(1), found.max(1)


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``confidence``, and ``reliable``.

    A text that is null or has no letter is ``und`` with confidence 0.
    ``reliable`` is false there and below the model's rejection bound. Columns
    of these names are replaced.
    """
    names = ("lang_pred", "confidence", "reliable")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in names]

    def add(batches):
        model = shared.value
        for batch in batches:
            found = [predict_run(run, model) for run in ts.runs(batch.column(len(kept)))]
            best = np.concatenate([b for b, _ in found]) if found else np.zeros(0, int)
            sure = np.concatenate([s for _, s in found]) if found else np.zeros(0)
            letters = np.array(batch.column(len(kept) + 1).to_pylist(), bool)
            sure = np.where(letters, sure, 0.0)
            lang = [model.languages[b] if has else UNKNOWN for b, has in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(lang, pa.string()), pa.array(sure),
                 pa.array(letters & (sure >= model.reject_below))], names=[*kept, *names])

    chosen = docs.select(*kept, F.col(text).alias("_text"),
                         F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letter"))
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("confidence", "double").add("reliable", "boolean")
    return chosen.mapInArrow(add, schema)
