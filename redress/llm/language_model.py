"""Language-model scores by prediction by partial matching.

The model is a trie of byte contexts, up to ``ORDER`` bytes long, with counts
from all training texts. A byte that was never seen in the longest known
context costs an escape to the next shorter one, where the bytes that the
longer context offered are excluded; below the empty context all bytes left
are equally likely. Every context that occurs is kept, so the trie grows with
the corpus.

Contexts reach across words and begin with the text. What a byte costs depends
on it and the ``ORDER`` bytes before it alone. Texts are packed into blocks,
and each block names its distinct strings of that length once. The trie is a
table in ``BUCKETS`` parts by the last ``SHARED`` bytes of the context: a part
has all longer contexts that its strings need, and only the shorter ones,
whose number the alphabet bounds, are given to every task. Blocks send their
strings to the parts and get back what they cost. Words, whose counts the base
score needs, are known by 64-bit hashes and go the same way in parts of their own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from redress.llm import textscan as ts
from redress.operators.joins import materialize

ORDER = 5
SHARED = 3  # contexts shorter than this are known to every task
BUCKETS = 512
BLOCK_BYTES = 8 << 20
PART_BYTES = 2 << 20  # of texts whose contexts are looked up together
TRIE = -1  # stands in the place of a block for a part of the trie
START, BOUNDARY, END = 0x0D, 0x20, 0x0A  # before a text, between its words, after it
SYMBOLS = 256 - 6 + 2  # bytes that can follow: no white space but the boundary and the end
_FOLD = np.where(ts.WHITE_SPACE, BOUNDARY, ts.LOWER).astype(np.uint8)


def _parts(run: ts.Run, limit: int = ts.RUN_BYTES):
    """A large run in smaller ones, each with its place in the large one."""
    first = 0
    while first < run.size:
        last = max(first + 1, int(np.searchsorted(run.offsets, run.offsets[first] + limit, "right")) - 1)
        at = run.offsets[first]
        yield int(at), ts.Run(first, run.data[at:run.offsets[last]], run.offsets[first:last + 1] - at)
        first = last


def _named(run: ts.Run, names):
    """Distinct numbers that ``names`` gives to the items of a run, and for each part of it the items' places among
    them and how many items each text has."""
    kinds, codes, number = [], [], []
    for _, part in _parts(run, PART_BYTES):
        found, rows = names(part)
        own, distinct = pd.factorize(found)
        kinds.append(distinct)
        codes.append(own.astype(np.int32))
        number.append(np.bincount(rows, minlength=part.size))
    inner, distinct = pd.factorize(np.concatenate(kinds))
    ends = np.cumsum([len(k) for k in kinds])
    return distinct, [(inner[end - len(k):end][own], n) for k, end, own, n in zip(kinds, ends, codes, number)]


def _string_bucket(keys: np.ndarray) -> np.ndarray:
    context = (keys >> np.uint64(8)) & _last(SHARED)
    return (ts.mix(context * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(BUCKETS)).astype(np.int64)


def _word_bucket(keys: np.ndarray) -> np.ndarray:
    """Bucket of each hash; one holds a range of hashes, whose first bits compress well."""
    return ((keys >> np.uint64(32)) * np.uint64(BUCKETS) >> np.uint64(32)).astype(np.int64)


def _by_bucket(keys: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of numbers by bucket and number, and where each bucket begins and the last ends."""
    order = np.lexsort((keys, bucket))
    return order, np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=BUCKETS))])


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, equal places of their bytes together, compressed."""
    planes = np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return len(columns[0]).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, columns: int = 2) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n * columns, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, n).transpose(0, 2, 1)).view("<i8")[..., 0]


def _summed(keys: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sum of their counts."""
    if not len(keys):
        return keys, seen
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(seen[order], first)


def _items(size: int):
    """Both kinds of items of a text, its strings and its words: place of the first bucket, naming and bucket."""
    return (0, lambda part: strings(part, size), _string_bucket), (BUCKETS, tokens, _word_bucket)


def _blocks(docs: DataFrame, text: str, learn: Column, keep: list[str], size: int) -> DataFrame:
    """Rows of two kinds: a block's items of one bucket (block, place, items), and its packed texts (block, texts)."""
    def pack(batches):
        made = 0
        for batch in batches:
            learns = np.array(batch.column(len(keep)).to_pylist(), bool)
            for run in ts.runs(batch.column(len(keep) + 1), BLOCK_BYTES):
                block = TaskContext.get().partitionId() << 32 | made
                made += 1
                texts = pa.RecordBatch.from_arrays(
                    [*(c.slice(run.first, run.size) for c in batch.columns[:len(keep)]),
                     batch.column(len(keep) + 1).slice(run.first, run.size)], names=[*keep, "_text"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(texts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block]), pa.array([None], pa.int32()), pa.array([None], pa.binary()),
                    pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=names)
                for place, naming, bucket in _items(size):
                    keys, parts = _named(run, naming)
                    seen, first = np.zeros(len(keys), np.int64), run.first
                    for codes, number in parts:
                        taught = np.repeat(learns[first:first + len(number)], number)
                        seen += np.bincount(codes[taught], minlength=len(keys))
                        first += len(number)
                    order, begins = _by_bucket(keys, bucket(keys))
                    keys, seen = keys[order].view(np.int64), seen[order]
                    used = np.flatnonzero(np.diff(begins))
                    found = [_packed(keys[begins[k]:begins[k + 1]], seen[begins[k]:begins[k + 1]]) for k in used]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(used), block)), pa.array((used + place).astype(np.int32)),
                        pa.array(found, pa.binary()), pa.nulls(len(used), pa.binary())], names=names)

    names = ["block", "place", "items", "texts"]
    chosen = docs.select(*keep, F.coalesce(learn, F.lit(True)).alias("_learn"), F.col(text).alias("_text"))
    return chosen.mapInArrow(pack, "block long, place int, items binary, texts binary")


def tokens(run: ts.Run) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of each text and 0 for the text's end, and the word's text."""
    found = ts.words(run)
    hashes = ts.range_hashes(ts.LOWER[run.data], found.starts, found.ends)
    number = np.bincount(found.rows, minlength=run.size)
    return np.insert(hashes, np.cumsum(number), np.uint64(0)), np.repeat(np.arange(run.size), number + 1)


def strings(run: ts.Run, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of each text behind the ``size - 1`` bytes before it, as a number, and the symbol's text."""
    found = ts.words(run)
    kept = ~ts.WHITE_SPACE[run.data]
    kept[found.ends[:-1][found.rows[1:] == found.rows[:-1]]] = True  # one boundary between two words
    number = np.diff(np.concatenate([[0], np.cumsum(kept)])[run.offsets]) + 1
    rows = np.repeat(np.arange(run.size), number)
    places = np.arange(len(rows)) + 7 * (rows + 1)
    inner = np.ones(len(rows), bool)
    inner[np.cumsum(number) - 1] = False
    data = np.full(len(rows) + 7 * run.size, START, np.uint8)
    data[places] = END
    data[places[inner]] = _FOLD[run.data[kept]]
    numbers = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))  # eight bytes from every place
    return numbers[places - 7].astype(np.uint64) & _last(size), rows


def _last(size: int) -> np.uint64:
    """Mask of the last ``size`` bytes of a number."""
    return np.uint64(2 ** (8 * size) - 1)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(sorted_keys, keys)
    at[at == len(sorted_keys)] = 0
    return at, sorted_keys[at] == keys if len(sorted_keys) else np.zeros(len(keys), bool)


class Level(NamedTuple):
    """Contexts of one length and what may follow them."""

    nodes: np.ndarray  # context and symbol, sorted
    shares: np.ndarray
    contexts: np.ndarray  # sorted
    escape: np.ndarray  # share of each context that goes to an escape
    total: np.ndarray
    next_escape: np.ndarray  # the same for the next shorter context, without this one's symbols
    next_total: np.ndarray


class Trie:
    """Counts of byte strings by length, as probabilities of what follows a context."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], shorter: Trie | None = None):
        """``counts`` of strings by length; with ``shorter``, of those longer than the ones it has."""
        self.levels: list[Level] = list(shorter.levels) if shorter else []
        self.counts = [*(shorter.counts if shorter else []), *(c for c in counts if len(c[0]))]
        for size, (nodes, seen) in list(enumerate(self.counts))[len(self.levels):]:
            contexts, first, kinds = np.unique(nodes >> np.uint64(8), return_index=True, return_counts=True)
            known = np.add.reduceat(seen, first)
            # Symbols too rare for a node of their own count as escapes.
            rare = np.zeros(len(contexts), np.int64)
            if size:
                at, counted = _find(self.counts[size - 1][0], contexts)  # all but the start of a text
                rare = np.where(counted, self.counts[size - 1][1][at] - known, 0)
            shorter = np.zeros((2, len(contexts)))
            if size:
                below = self.levels[-1]
                mask = np.uint64(2 ** (8 * size) - 1)
                covered = np.add.reduceat(below.shares[_find(below.nodes, nodes & mask)[0]], first)
                at, _ = _find(below.contexts, contexts & (mask >> np.uint64(8)))
                shorter = np.stack([below.escape[at] - kinds / 2, below.total[at] - covered - kinds / 2])
            self.levels.append(Level(nodes, seen - 0.5, contexts, kinds / 2 + rare, known + rare, *shorter))

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """Log-probability of the last byte of each string after the bytes before it."""
        cost = np.zeros(len(strings))
        left = np.arange(len(strings))
        longer = np.full(len(left), -1)  # the context that was escaped from
        for size in range(len(self.levels) - 1, -1, -1):
            level = self.levels[size]
            own = strings[left] & _last(size + 1)
            context, known = _find(level.contexts, own >> np.uint64(8))
            here = np.flatnonzero(known)
            context = context[here]
            node, hit = _find(level.nodes, own[here])
            before = longer[here]
            total, escape = level.total[context], level.escape[context]
            if size + 1 < len(self.levels):
                above = self.levels[size + 1]
                total = np.where(before >= 0, above.next_total[before], total)
                escape = np.where(before >= 0, above.next_escape[before], escape)
            share = np.where(hit, level.shares[node], escape)
            sure = total < 0.25  # the longer context offered all there is
            cost[left[here]] += np.log10(np.where(sure, 1.0, share) / np.where(sure, 1.0, total))
            longer[here] = context
            done = np.zeros(len(left), bool)
            done[here[hit]] = True
            left, longer = left[~done], longer[~done]
        rest = SYMBOLS - (len(self.levels[0].nodes) if self.levels else 0)
        cost[left] -= np.log10(max(rest, 1))
        return cost

    def score(self, run: ts.Run) -> np.ndarray:
        """Log-probability of each text of a run."""
        found, rows = strings(run, max(1, len(self.levels)))
        codes, distinct = pd.factorize(found)
        return np.bincount(rows, self.log10(distinct)[codes], minlength=run.size)


def _levels(keys: np.ndarray, seen: np.ndarray, sizes: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the last bytes of strings, for each number of bytes."""
    return [_summed(keys & _last(size), seen) for size in sizes]


def fit(named: DataFrame) -> DataFrame:
    """Counts of strings and words as a table like ``named`` (block, place, items): one row a bucket, ``TRIE`` as block.

    An item that occurs in no learning text stays, with a count of 0.
    """
    def merge(batches):
        bucket, waiting, size = None, [], 0

        def merged():
            columns = [np.concatenate(c) for c in zip(*waiting)]
            return _summed(columns[0], columns[1])

        def row():
            return pa.RecordBatch.from_arrays([pa.array([TRIE], pa.int64()), pa.array([bucket], pa.int32()),
                                               pa.array([_packed(*merged())], pa.binary())], names=["block", "place", "items"])

        for batch in batches:
            for place, data in zip(batch["place"].to_pylist(), batch["items"]):
                if place != bucket:
                    if waiting:
                        yield row()
                    bucket, waiting, size = place, [], 0
                waiting.append(_unpacked(data.as_py()))
                size += len(waiting[-1][0])
                if size > 1 << 21 and size > 2 * len(waiting[0][0]):
                    waiting = [merged()]
                    size = len(waiting[0][0])
        if waiting:
            yield row()

    return materialize(named.repartition("place").sortWithinPartitions("place").mapInArrow(merge, named.schema))


def shared_levels(trie: DataFrame, size: int) -> Trie:
    """Counts of all strings of up to ``SHARED`` bytes, whose number does not depend on the size of the corpus."""
    def shorten(batches):
        keys, seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for data in batch.column(0):
                own, counts = _unpacked(data.as_py())
                own, counts = _summed(own[counts > 0] & int(_last(SHARED)), counts[counts > 0])
                keys, seen = _summed(np.concatenate([keys, own]), np.concatenate([seen, counts]))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen)], names=["key", "seen"])

    found = trie.where(F.col("place") < BUCKETS).select("items").mapInArrow(
        shorten, "key long, seen long").groupBy("key").agg(F.sum("seen").alias("seen")).toArrow()
    return Trie(_levels(found["key"].to_numpy().view(np.uint64), found["seen"].to_numpy(), range(1, min(size, SHARED) + 1)))


def word_totals(trie: DataFrame) -> tuple[int, int]:
    """Number of all and of distinct tokens in learning texts."""
    def count(batches):
        for batch in batches:
            seen = [_unpacked(data.as_py())[1] for data in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([int(s.sum()) for s in seen], pa.int64()),
                                              pa.array([int((s > 0).sum()) for s in seen], pa.int64())], names=["n", "kinds"])

    found = trie.where(F.col("place") >= BUCKETS).select("items").mapInArrow(count, "n long, kinds long")
    return tuple(found.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first())


def values(named: DataFrame, trie: DataFrame, size: int) -> DataFrame:
    """What each block's items are worth, in their order: (block, place, worth).

    For a string it is the bits of its log-probability, a 32-bit number, for a word its count in learning texts.
    """
    shorter = named.sparkSession.sparkContext.broadcast(shared_levels(trie, size))

    def answer(batches):
        for batch in batches:
            blocks, places, out = [], [], []
            for block, place, data in zip(batch["block"].to_pylist(), batch["place"].to_pylist(), batch["items"]):
                keys, seen = _unpacked(data.as_py())
                keys = keys.view(np.uint64)
                if block == TRIE:  # comes before the blocks of its bucket
                    known, worth = keys, seen
                    if place < BUCKETS:
                        learned = seen > 0
                        own = Trie(_levels(keys[learned], seen[learned], range(SHARED + 1, size + 1)), shorter.value)
                        cost = [own.log10(keys[k:k + (1 << 20)]) for k in range(0, len(keys), 1 << 20)]
                        worth = np.concatenate(cost).astype(np.float32).view(np.uint32).astype(np.int64)
                    continue
                blocks.append(block)
                places.append(place)
                out.append(_packed(worth[np.searchsorted(known, keys)]))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(places, pa.int32()),
                                              pa.array(out, pa.binary())], names=["block", "place", "worth"])

    return (trie.unionByName(named).repartition("place").sortWithinPartitions("place", "block")
            .mapInArrow(answer, "block long, place int, worth binary"))


def _worth(run: ts.Run, found: pa.Table, place: int, naming, bucket):
    """What each distinct item of a run is worth, and a function that adds up values of the items for each text."""
    keys, parts = _named(run, naming)
    own = found.filter((pc.field("place") >= place) & (pc.field("place") < place + BUCKETS))
    worth = np.zeros(len(keys), np.int64)
    worth[_by_bucket(keys, bucket(keys))[0]] = np.concatenate([_unpacked(w, 1)[0] for w in own["worth"].to_pylist()])
    # Each text has its end, so none is without items.
    return worth, lambda v: np.concatenate([np.add.reduceat(v[codes], np.cumsum(n) - n) for codes, n in parts])


def score(docs: DataFrame, learn: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
          order: int = ORDER) -> DataFrame:
    """Score every whole text by a model of the texts for which ``learn`` is true.

    Words are separated by ASCII white space, A to Z count as a to z, and each
    text ends with an end token. Returns ``keep`` and

    - ``n_tokens``, ``n_known``: tokens of the text, and those that occur in training texts;
    - ``train_tokens``, ``train_kinds``: all tokens and distinct tokens of the training texts;
    - ``base_score``: log10 probability by token counts, one added to each count;
    - ``score``: log10 probability by the trie.

    A null text is an empty one; ``learn`` counts as true where it is null.
    Repeated rows are scored each. Without training texts all bytes are equally
    likely.
    """
    keep = list(keep)
    size = order + 1
    packed = materialize(_blocks(docs, text, learn, keep, size))
    named = packed.where(F.col("items").isNotNull()).select("block", "place", "items")
    trie = fit(named)
    learned, kinds = word_totals(trie)

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        found, out = found.sort_by("place"), []
        for payload in texts["texts"].to_pylist():
            batch = pa.ipc.open_stream(payload).read_next_batch()
            run = next(ts.runs(batch["_text"], BLOCK_BYTES))
            (cost, per_string), (seen, per_word) = (_worth(run, found, *kind) for kind in _items(size))
            out.append(pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, (
                    per_word(np.ones(len(seen), np.int64)), per_word((seen > 0).astype(np.int64)),
                    np.full(run.size, learned), np.full(run.size, kinds),
                    per_word(np.log10((seen + 1) / (learned + kinds + 1))), per_string(cost.astype(np.uint32).view(np.float32).astype(float))))], names=names))
        return pa.Table.from_batches(out, to_arrow_schema(schema) if not out else None)

    names = [*keep, "n_tokens", "n_known", "train_tokens", "train_kinds", "base_score", "score"]
    schema = docs.select(*keep).schema
    for name in names[len(keep):]:
        schema = schema.add(name, "double" if name.endswith("score") else "long")
    texts = packed.where(F.col("texts").isNotNull()).select("block", "texts")
    return texts.groupBy("block").cogroup(values(named, trie, size).groupBy("block")).applyInArrow(add_up, schema)
