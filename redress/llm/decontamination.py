"""Benchmark passages in documents, found under edits.

A copy with edits still has short stretches without any. Seeds of a few bytes
are read from passages and documents at the same kinds of places: word starts,
characters of scripts that write no spaces, and places chosen by the bytes
that follow. How long a passage's seeds are follows from its length and the
share of edits allowed, so that one of them is left whole with probability
``RECALL``. Where seeds meet, up to 64 bytes of the passage around the seed are
compared with the document, many pairs at a time; where these agree, the window
of the document as long as the passage is compared by exact edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.llm import textscan as ts

RECALL = 0.95  # least probability that a copy with as many edits as allowed keeps a seed
SEED = range(4, 13)  # bytes
PIECE, MARGIN = 64, 12  # bytes of a passage compared first, and of the document beside them
PAIRS = 1 << 14  # compared at a time
SHORTEST = 40  # bytes; shorter passages are searched for as they are, too, and then have to be whole words
BLOCK_BYTES = 16 << 20  # of passages that tasks hold at a time
_FOLD = np.where(ts.WHITE_SPACE, 32, ts.LOWER).astype(np.uint8)


def seed_length(length: int, share: float) -> int:
    """Most bytes that a seed of a passage can have for ``RECALL``, counting seeds that don't overlap."""
    for size in reversed(SEED):
        whole = (1 - share) ** (size + 1)
        if 1 - (1 - whole) ** (length // (size + 1)) >= RECALL:
            return size
    return SEED[0]


def seed_places(run: ts.Run) -> np.ndarray:
    """Where seeds begin in folded texts; apart from word starts, the bytes that follow decide."""
    data = run.data
    chosen = data >= 0xE0  # first bytes of Chinese, Japanese, Thai and other characters
    if len(data) > 2:
        next_three = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
        chosen[:-2] |= (next_three + np.uint32(1)) * np.uint32(0x9E3779B1) >> np.uint32(29) == 0
    chosen[ts.words(run, ts.NOT_ALNUM).starts] = True
    return np.flatnonzero(chosen)


def seed_hashes(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place; ``data`` has 16 more bytes after the last."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mask = lambda n: np.uint64(2 ** (8 * n) - 1)
    first = eight[at] & mask(min(size, 8))
    return ts.mix(first * np.uint64(0x9E3779B97F4A7C15) + (eight[at + 8] & mask(size - 8) if size > 8 else np.uint64(0)))


def fold(text: str | None) -> bytes:
    """Bytes of a text with A to Z in lower case and any ASCII white space as a space."""
    return _FOLD[np.frombuffer((text or "").encode(), np.uint8)].tobytes()


class Index:
    """Passages by the hashes of their seeds."""

    def __init__(self, items: list[tuple[object, bytes]], share: float):
        self.items = items
        self.short = [k for k, (_, text) in enumerate(items) if 0 < len(text) < SHORTEST]
        self.lengths = np.array([len(text) for _, text in items], np.int64)
        self.slack = (share * self.lengths).astype(np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.lengths)])
        text = np.frombuffer(b"".join(text for _, text in items), np.uint8)
        self.data = np.concatenate([text, np.zeros(PIECE, np.uint8)])
        at = seed_places(ts.Run(0, text, self.begins))
        owner = np.searchsorted(self.begins, at, "right") - 1
        sizes = np.array([seed_length(n, share) for n in self.lengths.tolist()], np.int64)
        fits = at + sizes[owner] <= self.begins[owner + 1]
        at, owner = at[fits], owner[fits]
        self.tables = []
        for size in np.unique(sizes[owner]).tolist():
            own = np.flatnonzero(sizes[owner] == size)
            hashes = seed_hashes(self.data, at[own], size)
            order = np.argsort(hashes, kind="stable")
            known = np.zeros(1 << 22, bool)
            known[hashes >> np.uint64(42)] = True
            own = own[order]
            self.tables.append((size, known, hashes[order], owner[own], at[own] - self.begins[owner[own]]))

    def meetings(self, run: ts.Run):
        """Pairs of a passage and the place where it would begin, for folded texts."""
        padded = np.concatenate([np.zeros(PIECE, np.uint8), run.data, np.zeros(2 * PIECE, np.uint8)])
        places = seed_places(run)
        for size, known, hashes, owner, before in self.tables:
            found = seed_hashes(padded, places + PIECE, size)
            on = np.flatnonzero(known[found >> np.uint64(42)])
            low, high = np.searchsorted(hashes, found[on], "left"), np.searchsorted(hashes, found[on], "right")
            ends = np.cumsum(high - low)
            for first in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
                pair = np.arange(first, min(first + PAIRS, int(ends[-1])))
                of = np.searchsorted(ends, pair, "right")
                hit = high[of] - (ends[of] - pair)
                item, place = owner[hit], places[on[of]]
                near = self.agree(padded, item, before[hit], place + PIECE)
                yield from zip(item[near].tolist(), (place - before[hit])[near].tolist(), place[near].tolist())

    def agree(self, data: np.ndarray, item: np.ndarray, before: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether the passage around each seed is near the text there: ``edit_distance`` for all pairs at once."""
        length = np.minimum(self.lengths[item], PIECE)
        begin = np.clip(before - PIECE // 2, 0, self.lengths[item] - length)
        piece = self.data[(self.begins[item] + begin)[:, None] + np.arange(PIECE)]
        start = place - (before - begin) - MARGIN
        one, top = np.uint64(1), np.uint64(1) << (length - 1).astype(np.uint64)
        more, less = np.full(len(item), ~np.uint64(0)), np.zeros(len(item), np.uint64)
        score = length.copy()
        best = score.copy()
        for step in range(int(length.max(initial=0)) + 2 * MARGIN):
            seen = data[np.clip(start + step, 0, len(data) - 1)]
            equal = np.packbits(piece == seen[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
            across = (((equal & more) + more) ^ more) | equal | less
            up, down = less | ~(across | more), more & across
            score += ((up & top) != 0).astype(np.int64) - ((down & top) != 0)
            up, down = up << one, down << one
            vertical = equal | less
            more, less = down | ~(vertical | up), up & vertical
            np.minimum(best, score, out=best)
        # Edits can gather in one part of a long passage: twice the average is let pass.
        return best <= np.where(self.lengths[item] <= PIECE, self.slack[item], np.minimum(
            self.slack[item], 2 * PIECE * self.slack[item] // self.lengths[item] + 1))


def edit_distance(item: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the first such part ends.

    All rows of a column are updated at once in the bits of two integers.
    """
    masks: dict[int, int] = {}
    for k, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, score = full, 0, len(item)
    best = (score, 0)
    for k, byte in enumerate(text):
        equal = masks.get(byte, 0)
        across = (((equal & more) + more) ^ more) | equal | less
        up, down = less | (~(across | more) & full), more & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        vertical = equal | less
        more, less = down | (~(vertical | up) & full), up & vertical
        if score < best[0]:
            best = (score, k + 1)
    return best


def _in_word(data: np.ndarray, run: ts.Run, at: int) -> bool:
    """Whether a place in folded texts has an ASCII letter or digit of the same text on both sides."""
    if at in (0, len(data)) or run.offsets[np.searchsorted(run.offsets, at)] == at:
        return False
    return all(b < 128 and not ts.NOT_ALNUM[b] for b in data[at - 1:at + 1])


def find(run: ts.Run, index: Index) -> list[tuple[int, int, int, int, int]]:
    """(text, passage, start, end, distance) of the passages in a run; positions in characters."""
    data = _FOLD[run.data]
    tried, hits = {}, []
    for item, begin, place in index.meetings(run._replace(data=data)):
        row = int(np.searchsorted(run.offsets, place, "right")) - 1
        text = index.items[item][1]
        slack = int(index.slack[item])
        near = (row, item, begin // (slack + 1))
        if near in tried:
            continue
        tried[near] = True
        first, last = int(run.offsets[row]), int(run.offsets[row + 1])
        low, high = max(first, begin - 2 * slack), min(last, begin + len(text) + 2 * slack)
        window = data[low:high].tobytes()
        at = window.find(text)
        if at >= 0:
            if len(text) >= SHORTEST:  # shorter ones are searched for below
                hits.append((row, item, low + at, low + at + len(text), 0))
            continue
        distance, end = edit_distance(text, window)
        if distance <= slack:
            _, back = edit_distance(text[::-1], window[:end][::-1])
            hits.append((row, item, low + end - back, low + end, distance))
    whole = data.tobytes() if index.short else b""
    for item in index.short:
        text = index.items[item][1]
        at = whole.find(text)
        while at >= 0:
            row = int(np.searchsorted(run.offsets, at, "right")) - 1
            if at + len(text) <= run.offsets[row + 1] and not (_in_word(data, run, at) or _in_word(data, run, at + len(text))):
                hits.append((row, item, at, at + len(text), 0))
            at = whole.find(text, at + 1)
    if not hits:
        return []
    lead = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
    count = lambda row, at: int(lead[at] - lead[run.offsets[row]])
    return sorted({(row, item, count(row, a), count(row, b), d) for row, item, a, b, d in hits})


def find_passages(docs: DataFrame, passages: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  share: float = 0.15) -> DataFrame:
    """Places of benchmark passages: ``keep``, ``item_id``, ``start``, ``end``, ``distance``.

    ``passages`` has ``item_id`` and ``text``. A passage is found where part of
    a text is within ``share`` of the passage's length in edits, letter case and
    the kind of white space aside; with as many edits as that, some are missed
    (see ``RECALL``). Positions count characters. Null and empty texts and passages
    match nothing, repeated rows match each. Passages are held by the tasks in
    blocks of about ``BLOCK_BYTES``, so any number of them can be given.
    """
    names = [*keep, "item_id", "start", "end", "distance"]
    items = passages.select("item_id", "text").where(F.length("text") > 0).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chosen = docs.select(*keep, F.col(text).alias("_text"))
    schema = docs.select(*keep).schema
    schema = schema.add("item_id", passages.schema["item_id"].dataType)
    for name in names[-3:]:
        schema = schema.add(name, "long")
    blocks = size // BLOCK_BYTES + 1
    results = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(sorted(
            {(r["item_id"], fold(r["text"].strip())) for r in own}, key=str))

        def search(batches, shared=shared):
            index = Index(shared.value, share)
            for batch in batches:
                for run in ts.runs(batch.column(len(keep))):
                    hits = find(run, index)
                    if hits:
                        rows, items, *places = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [*(c.take(pa.array([run.first + r for r in rows]))
                               for c in batch.columns[:-1]),
                             pa.array([index.items[k][0] for k in items]), *(pa.array(p, pa.int64()) for p in places)],
                            names=names)

        results.append(chosen.mapInArrow(search, schema))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
