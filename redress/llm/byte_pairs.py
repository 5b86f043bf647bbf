"""Byte-pair encoding of whole texts, and its exact reversal.

A rank file says which neighbouring parts of a piece of text join first. Texts
are cut into pieces before that: contractions, words, numbers, other signs and
white space, the first three with the one space before them. No regular
expression does this. Every character has a class, and every class is a
transition of a small automaton. Transitions compose associatively, so one scan
over all characters of many texts gives the state before each of them, and with
it the places where pieces begin. Each distinct piece of a block of texts is
joined once.
"""

from __future__ import annotations

import base64
import functools
import heapq

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from redress.llm import textscan as ts

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 2 << 20  # of texts whose distinct pieces are joined together
LONG_PIECE = 64  # bytes; longer pieces are joined one by one
NEVER = 1 << 30  # rank of neighbours that don't join
TOKENS = "struct<ids:array<int>,ends:array<int>>"

# Classes of characters. A space or other white space counts as the last one if a visible character follows in the text.
LETTER, DIGIT, SIGN, SHORT, LONG, WITHIN, SPACE, BREAK = range(8)
# States: what the piece in progress is after a character. FRESH: none, the next character begins one.
FRESH, IN_WORD, IN_NUMBER, IN_SIGNS, AFTER_SPACE, IN_GAP, ONE_LEFT, TWO_LEFT = range(8)
#: For each class: the states that it goes on from, with the state after it, and the state after it begins a piece.
RULES = {
    LETTER: ({IN_WORD: IN_WORD, AFTER_SPACE: IN_WORD, ONE_LEFT: FRESH, TWO_LEFT: ONE_LEFT}, IN_WORD),
    DIGIT: ({IN_NUMBER: IN_NUMBER, AFTER_SPACE: IN_NUMBER}, IN_NUMBER),
    SIGN: ({IN_SIGNS: IN_SIGNS, AFTER_SPACE: IN_SIGNS}, IN_SIGNS),
    SHORT: ({IN_SIGNS: IN_SIGNS, AFTER_SPACE: IN_SIGNS}, ONE_LEFT),  # an apostrophe before s, t, m or d
    LONG: ({IN_SIGNS: IN_SIGNS, AFTER_SPACE: IN_SIGNS}, TWO_LEFT),  # an apostrophe before re, ve or ll
    WITHIN: ({IN_GAP: IN_GAP}, IN_GAP),
    SPACE: ({}, AFTER_SPACE),
    BREAK: ({}, FRESH),
}


@functools.cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whether a class begins a piece in a state; each class's transition, also at the start of a text; products; results.

    A transition is a number. ``products[a, b]`` is the one that does ``a``,
    then ``b``; ``results[a]`` is the state that ``a`` leads to from FRESH.
    """
    begins = np.array([[q not in RULES[c][0] for q in range(8)] for c in range(8)])
    moves = [tuple(RULES[c][0].get(q, RULES[c][1]) for q in range(8)) for c in range(8)]
    moves += [(move[FRESH],) * 8 for move in moves]  # a text's first character forgets what came before
    found = list(dict.fromkeys([tuple(range(8)), *moves]))
    for a in found:  # grows until every product is in it
        for b in moves:
            if (both := tuple(b[q] for q in a)) not in found:
                found.append(both)
    number = {move: k for k, move in enumerate(found)}
    products = np.array([[number[tuple(b[q] for q in a)] for b in found] for a in found], np.uint8)
    assert len(found) <= 256
    return begins, np.array([number[m] for m in moves], np.uint8), products, np.array([m[FRESH] for m in found], np.uint8)


def scan(transitions: np.ndarray, products: np.ndarray, width: int = 128) -> np.ndarray:
    """Product of all transitions up to each place: within rows first, then over the rows' totals."""
    rows = -(-len(transitions) // width)
    table = np.zeros((rows, width), np.uint8)  # 0 changes nothing
    table.ravel()[:len(transitions)] = transitions
    table = np.ascontiguousarray(table.T)
    for k in range(1, width):
        table[k] = products[table[k - 1], table[k]]
    if rows > 1:
        table[:, 1:] = products[scan(table[-1, :-1], products, width), table[:, 1:]]
    return table.T.ravel()[:len(transitions)]


@functools.cache
def character_classes() -> np.ndarray:
    """LETTER, DIGIT, SIGN, SPACE or BREAK for each code point, by the Unicode tables of the tokenizer's library.

    The library splits a text of all characters by property; with one id for
    each byte, the ids are the characters that have the property.
    """
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype("<u4")
    everything = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, SIGN, np.uint8)
    for group, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BREAK, r"\s+")):
        own = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        chosen = own.encode_to_numpy(everything, disallowed_special=()).astype(np.uint8).tobytes().decode()
        classes[np.frombuffer(chosen.encode("utf-32-le"), "<u4")] = group
    classes[ord(" ")] = SPACE
    return classes


def piece_starts(run: ts.Run) -> np.ndarray:
    """Byte offsets in a run of texts at which pieces begin; the first byte of a text always does."""
    if not len(run.data):
        return np.zeros(0, np.int64)
    places = np.flatnonzero(run.data & 0xC0 != 0x80)
    points = np.frombuffer(run.data.tobytes().decode().encode("utf-32-le"), "<u4")
    first = ts.row_starts(run)[places]
    classes = character_classes()[points]
    followed = np.zeros(len(points), bool)  # by a visible character of the same text
    followed[:-1] = (classes[1:] < SPACE) & ~first[1:]
    classes[(classes >= SPACE) & ~followed] = WITHIN

    ahead = lambda at, k: np.where((at + k < len(points)) & ~first[np.minimum(at + k, len(points) - 1)],
                                   points[np.minimum(at + k, len(points) - 1)], 0)
    marks = np.flatnonzero(points == ord("'"))
    one, two = ahead(marks, 1), ahead(marks, 2)
    two[one == 0] = 0
    classes[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]]
    classes[marks[np.isin(*pairs)]] = LONG

    begins, transitions, products, results = automaton()
    states = results[scan(transitions[classes + 8 * first], products)]
    before = np.concatenate([[FRESH], states[:-1]])
    return places[begins[classes, before] | first]


@functools.lru_cache(maxsize=2)
def ranks(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of each part in a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(part): int(rank) for part, rank in map(bytes.split, lines)}


def join_pairs(piece: bytes, known: dict[bytes, int]) -> list[int]:
    """Ids of a piece: the neighbours of least rank join first, of equal ones the leftmost.

    Candidates wait in a heap, so a piece of any length takes little more than linear time.
    """
    if piece in known:
        return [known[piece]]
    end = [*range(1, len(piece) + 1), 0]  # of the part that begins at each byte; 0: none begins here any more
    before = list(range(-1, len(piece)))
    waiting = [(known[piece[k:k + 2]], k, k + 2) for k in range(len(piece) - 1) if piece[k:k + 2] in known]
    heapq.heapify(waiting)
    while waiting:
        _, start, stop = heapq.heappop(waiting)
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two has joined another part
        end[start], end[middle], before[stop] = stop, 0, start
        for a, b in ((start, end[stop]), (before[start], stop)):
            if a >= 0 and b and (rank := known.get(piece[a:b])) is not None:
                heapq.heappush(waiting, (rank, a, b))
    ids, at = [], 0
    while at < len(piece):
        ids.append(known[piece[at:end[at]]])
        at = end[at]
    return ids


@functools.lru_cache(maxsize=2)
def joins(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids that join, as one sorted number each, and the id that each pair gives."""
    known = ranks(path)
    pairs = np.fromiter((x for part, rank in known.items() for k in range(1, len(part))
                         if part[:k] in known and part[k:] in known
                         for x in (known[part[:k]] << 32 | known[part[k:]], rank)), np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0])]
    return np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])


def _joined(left: np.ndarray, right: np.ndarray, path: str) -> np.ndarray:
    keys, results = joins(path)
    wanted = left << 32 | right
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, results[at], NEVER)


def join_many(data: np.ndarray, lengths: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many pieces, whose bytes follow one another, and each piece's number of ids.

    In every round each piece joins its neighbours of least rank, of equal ones
    the leftmost; pieces without such neighbours are done.
    """
    known = ranks(path)
    ids = np.array([known[bytes([b])] for b in range(256)])[data]
    owner = np.repeat(np.arange(len(lengths)), lengths)
    ready = [(ids[:0], owner[:0])]
    rank = np.full(len(ids), NEVER)  # of each id with the next one of its piece
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inner] = _joined(ids[inner], ids[inner + 1], path)
    while len(ids):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        size = np.diff(first, append=len(ids))
        least = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), first)
        goes_on = least >> 32 < NEVER
        at = least[goes_on] & 0xFFFFFFFF
        stays = np.repeat(goes_on, size)
        ready.append((ids[~stays], owner[~stays]))
        ids[at] = rank[at]
        stays[at + 1] = False
        at = (np.cumsum(stays) - 1)[at]
        ids, owner, rank = ids[stays], owner[stays], rank[stays]
        for left in (at - 1, at):  # only these pairs are new
            near = (left >= 0) & (left + 1 < len(ids))
            near[near] = owner[left[near]] == owner[left[near] + 1]
            rank[left[~near & (left >= 0)]] = NEVER
            rank[left[near]] = _joined(ids[left[near]], ids[left[near] + 1], path)
    ids, owner = (np.concatenate(x) for x in zip(*ready))
    return ids[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(lengths))


def encode_run(run: ts.Run, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a run in a row, and each text's offset in them.

    Each distinct piece is joined once; all its places take their ids from there.
    """
    starts = piece_starts(run)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(run.size + 1, np.int64)
    ends = np.append(starts[1:], len(run.data))
    _, places, codes = np.unique(ts.range_hashes(run.data, starts, ends), return_index=True, return_inverse=True)
    lengths = ends[places] - starts[places]
    short = lengths <= LONG_PIECE
    ids, counts = join_many(run.data[ts.ranges(starts[places[short]], lengths[short])], lengths[short], path)
    count = np.zeros(len(places), np.int64)
    count[short] = counts
    pool = [ids]
    for k in np.flatnonzero(~short):
        pool.append(np.array(join_pairs(run.data[starts[places[k]]:ends[places[k]]].tobytes(), ranks(path)), np.int32))
        count[k] = len(pool[-1])
    order = np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)])
    first = np.zeros(len(places), np.int64)
    first[order] = np.cumsum(count[order]) - count[order]
    total = np.concatenate([[0], np.cumsum(count[codes])])
    return np.concatenate(pool)[ts.ranges(first[codes], count[codes])], total[np.searchsorted(starts, run.offsets)]


@functools.lru_cache(maxsize=2)
def spellings(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all ids in a row, and each id's start in them and length."""
    parts = {rank: part for part, rank in ranks(path).items()}
    lengths = np.array([len(parts.get(k, b"")) for k in range(max(parts) + 1)])
    return np.frombuffer(b"".join(parts[k] for k in sorted(parts)), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode(docs: DataFrame, path: str, text: str = "text", name: str = "tokens") -> DataFrame:
    """Replace the column ``text`` by ``name``: the ids of each whole text, and the byte of the text where each id ends.

    ``path`` is a rank file that every executor can read, in which every part
    arises by joining others. A null text counts as
    an empty one, which has no ids. Strings that look like control tokens are
    ordinary text. A column called ``name`` is replaced; others and repeated
    rows stay.
    """
    kept = [c for c in docs.columns if c not in (text, name)]

    def add(batches):
        for batch in batches:
            for run in ts.runs(batch.column(len(kept)), BLOCK_BYTES):
                ids, offsets = encode_run(run, path)
                ends = np.cumsum(spellings(path)[2][ids]) - np.repeat(run.offsets[:-1], np.diff(offsets))
                rows = pa.array(offsets, pa.int32())
                lists = [pa.ListArray.from_arrays(rows, pa.array(x, pa.int32())) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(run.first, run.size).columns[:-1], pa.StructArray.from_arrays(lists, ["ids", "ends"])],
                    names=[*kept, name])

    chosen = docs.select(*kept, F.col(text).alias("_text"))
    return chosen.mapInArrow(add, docs.select(*kept).schema.add(name, DataType.fromDDL(TOKENS)))


def decode(docs: DataFrame, path: str, tokens: str = "tokens", name: str = "decoded") -> DataFrame:
    """Replace the column ``tokens`` by ``name``: the bytes that its ids spell, each placed by where it ends.

    Null tokens give a null; a column called ``name`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (tokens, name)]

    def add(batches):
        data, first, _ = spellings(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, texts = batch.slice(at, 200), []
                for row in part.column(len(kept)):
                    ids, ends = (row[x].values.to_numpy() if row.is_valid else None for x in ("ids", "ends"))
                    texts.append(data[ts.ranges(first[ids], np.diff(ends, prepend=0))].tobytes() if row.is_valid else None)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.binary())], names=[*kept, name])

    chosen = docs.select(*kept, F.col(tokens).alias("_tokens"))
    return chosen.mapInArrow(add, docs.select(*kept).schema.add(name, "binary"))
