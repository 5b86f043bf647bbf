"""Document quality by weak supervision.

Rules look at counts of each text and vote good, vote bad or abstain. No rule
has to hold: expectation-maximisation over the vote patterns of the whole
corpus estimates how accurate each rule is, and a document's quality is the
posterior probability of being good given its votes. Patterns are counted
before they leave the tasks, so the estimate sees every document but only
``3 ** len(rules)`` rows.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.llm import textscan as ts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_letters")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8


def _count(run: ts.Run) -> dict[str, np.ndarray]:
    n, data = run.size, run.data
    found = ts.words(run)
    per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[run.offsets])
    lead = (data & 0xC0) != 0x80
    out = {
        "n_words": np.bincount(found.rows, minlength=n),
        "word_chars": per_row(lead & ~ts.WHITE_SPACE[data]),
        "n_symbols": per_row(SYMBOLS[data]),
        "n_upper": per_row((data >= 65) & (data <= 90)),
        "n_letters": per_row((ts.LOWER[data] >= 97) & (ts.LOWER[data] <= 122)),
    }

    newline = np.zeros(256, bool)
    newline[10] = True
    lines = ts.words(run, newline)
    before = np.concatenate([[0], np.cumsum(~ts.WHITE_SPACE[data])])
    full = before[lines.ends] > before[lines.starts]
    rows = lines.rows[full]
    keys = ts.range_hashes(data, lines.starts[full], lines.ends[full]) + ts.mix(rows.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    out["n_lines"] = np.bincount(rows, minlength=n)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(rows[first], minlength=n)

    repeated = np.zeros(len(found.rows) + 1, np.int64)
    windows = ts.window_hashes(ts.range_hashes(data, found.starts, found.ends), WINDOW)
    if len(windows):
        own = found.rows[:len(windows)] == found.rows[WINDOW - 1:]
        keys = windows[own] + ts.mix(found.rows[:len(windows)][own].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        at = np.flatnonzero(own)[again]
        np.add.at(repeated, at, 1)
        np.add.at(repeated, at + WINDOW, -1)
    covered = np.cumsum(repeated)[:-1] > 0
    out["n_repeat_words"] = np.bincount(found.rows[covered], minlength=n)
    return out


def text_counts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and the counts named in ``COUNTS`` for every text.

    Words are separated by ASCII white space; ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words in
    8-word windows found at least twice in the text. A null or empty text has
    zeros; repeated rows stay repeated.
    """
    def count(batches):
        for batch in batches:
            parts = [_count(run) for run in ts.runs(batch.column(len(keep)))]
            columns = [pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in COUNTS] \
                if parts else [pa.array([], pa.int64()) for _ in COUNTS]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*keep, *COUNTS])

    chosen = docs.select(*keep, F.col(text).alias("_text"))
    schema = chosen.drop("_text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return chosen.mapInArrow(count, schema)


@dataclasses.dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, good where ``good`` holds, else abstains."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words",
         "word_chars between 3 * n_words and 9 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words", "100 * n_symbols <= n_words"),
    Rule("symbol_density", "25 * n_symbols > word_chars", "200 * n_symbols <= word_chars"),
    Rule("repeated_lines", "3 * n_dup_lines > n_lines", "10 * n_dup_lines <= n_lines"),
    Rule("repeated_words", "5 * n_repeat_words > n_words", "20 * n_repeat_words <= n_words"),
    Rule("capitals", "3 * n_upper > n_letters", "10 * n_upper <= n_letters"),
)


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """All votes as a text with one of ``-``, ``+`` and ``0`` for each rule."""
    return F.concat(*[F.when(F.expr(r.bad), "-").when(F.expr(r.good), "+").otherwise("0") for r in rules])


def fit_accuracies(patterns: list[str], counts: list[int], rounds: int = 200,
                   tolerance: float = 1e-9) -> tuple[np.ndarray, float, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns each rule's chances of voting good or bad given the true class
    (class, rule, vote), the share of good documents, and the posterior
    probability of being good for each pattern. A rule keeps at least an even
    chance of being right when it votes, which settles which class is "good".
    """
    if not patterns:
        return np.zeros((2, 0, 3)), 0.5, np.zeros(0)
    vote = np.array([["-0+".index(v) for v in p] for p in patterns])
    seen = (vote[:, :, None] == np.arange(3)).astype(float)  # pattern, rule, vote
    weight = np.asarray(counts, float)
    posterior = np.where((vote == 0).sum(1) < 2, 0.9, 0.1)
    for _ in range(rounds):
        share = np.clip((weight @ posterior + 1) / (weight.sum() + 2), 0.02, 0.98)
        chances = np.stack([np.einsum("p,prv->rv", weight * q, seen) + 0.5
                            for q in (1 - posterior, posterior)])
        chances /= chances.sum(2, keepdims=True)
        # A bad vote is never likelier for good documents than for bad ones, nor the reverse.
        for v, (less, more) in ((0, (1, 0)), (2, (0, 1))):
            even = (chances[0, :, v] + chances[1, :, v]) / 2
            wrong = chances[less, :, v] > chances[more, :, v]
            chances[:, wrong, v] = even[wrong]
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", seen, np.log(chances[1] / chances[0]))
        updated = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        moved = np.abs(updated - posterior).max()
        posterior = updated
        if moved < tolerance:
            break
    return chances, float(share), posterior


def quality_posterior(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``votes`` and ``quality``, the posterior probability that a document is good.

    ``counted`` has the columns that the rules name. It is read twice, so pass a
    stored table. Of an empty table nothing is learned and nothing returned.
    """
    voted = counted.withColumn("votes", votes(rules))
    patterns = voted.groupBy("votes").count().collect()  # at most 3 ** len(rules) rows
    patterns.sort(key=lambda r: r["votes"])
    _, _, posterior = fit_accuracies([r["votes"] for r in patterns], [r["count"] for r in patterns])
    found = counted.sparkSession.createDataFrame(
        [(r["votes"], float(q)) for r, q in zip(patterns, posterior)], "votes string, quality double")
    return voted.join(F.broadcast(found), "votes")
