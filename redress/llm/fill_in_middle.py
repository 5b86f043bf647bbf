"""Texts rearranged so that a model learns to fill in a missing middle.

A chosen share of texts is cut in three at random units. The parts change
places, each behind a mark that names it: prefix, suffix, middle; or suffix,
prefix, middle. Texts are read from their compressed frames: only frames that a
cut goes through are expanded, the others move as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from redress.llm import frames as fr

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Of 100 texts, how many are rearranged, and of 100 of those, how many have the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
RESULTS = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "array<binary>"}
_MARK_FRAMES = {mark: fr.compress(mark.encode()) for mark in MARKS}


def store(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``frames`` in place of the text and ``has_mark``, whether the text itself contains a mark."""
    has = F.lit(False)
    for mark in MARKS:
        has = has | F.contains(F.coalesce(text, F.lit("")), F.lit(mark))
    return fr.store(docs.withColumn("has_mark", has), text)


def rearrange(frames: list[dict], draws: tuple[int, int, int, int], has_mark: bool) -> dict:
    """A text's form, the lengths of its first two parts, and its frames in their new order.

    Two draws choose the cuts among all places between units, the third
    whether to rearrange, the fourth the order. Texts that are empty or contain
    a mark stay as they are.
    """
    n = sum(f["units"] for f in frames)
    if not n or has_mark or draws[2] % 100 >= REARRANGED:
        return {"n_units": n, "form": "plain", "output": [f["data"] for f in frames]}
    first, second = sorted(draw % (n + 1) for draw in draws[:2])
    rest, suffix = fr.cut(frames, second)
    prefix, middle = fr.cut(rest, first)
    parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
    form, order = ("spm", (SUFFIX, PREFIX, MIDDLE)) if draws[3] % 100 < SUFFIX_FIRST else ("psm", MARKS)
    return {"n_units": n, "form": form, "prefix_chars": sum(f["chars"] for f in prefix),
            "middle_chars": sum(f["chars"] for f in middle),
            "output": [data for mark in order for data in (_MARK_FRAMES[mark], *(f["data"] for f in parts[mark]))]}


def restore(output: list[bytes], form: str) -> Iterator[bytes]:
    """Frames of the original text, in order, from those of a rearranged one."""
    if form == "plain":
        yield from output
        return
    marks = {data: mark for mark, data in _MARK_FRAMES.items()}
    for wanted in (PREFIX, MIDDLE, SUFFIX):
        now = None
        for data in output:
            now = marks.get(data, now)
            if now == wanted and data not in marks:
                yield data


def fill_in_middle(stored: DataFrame, key: str = "doc_id", seed: int = 42) -> DataFrame:
    """Replace ``frames`` and ``has_mark`` of stored texts by the rearranged texts.

    Adds ``n_units``, ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``, the
    frames of the new text. Columns of these names are replaced; others and
    repeated rows stay. The draws depend on ``seed`` and ``key`` alone: rows with
    equal keys get equal ones, and a null key counts as an empty string.
    """
    kept = [c for c in stored.columns if c not in ("frames", "has_mark", *RESULTS)]
    schema = stored.select(*kept).schema
    for name, kind in RESULTS.items():
        schema = schema.add(name, DataType.fromDDL(kind))
    kinds = dict(zip(RESULTS, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))))

    def add(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [rearrange(frames.as_py(), tuple(int(drawn.as_py()[k:k + 8], 16) for k in (0, 8, 16, 24)), has.as_py())
                        for frames, has, drawn in zip(*part.columns[len(kept):])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *(pa.array([r.get(c) for r in rows], kind) for c, kind in kinds.items())],
                    names=[*kept, *RESULTS])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return stored.select(*kept, "frames", "has_mark", drawn.alias("_drawn")).mapInArrow(add, schema)
