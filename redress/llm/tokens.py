"""Token ids of many texts at once.

A byte-level vocabulary splits a text at white space before anything else, so
a text's ids are those of its words, one after the other. Words recur far more
often than texts do: each distinct word of a run of texts is encoded once, and
the ids are put together from there.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from redress.llm import textscan as ts

VOCABULARY = "byte_bpe_50k.json"
BLOCK_BYTES = 4 << 20  # of texts whose distinct words are encoded together
#: How the vocabulary splits texts: contractions, letters, digits, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.lru_cache(maxsize=4)
def tokenizer(path: str, plain: bool = False) -> Tokenizer:
    """The tokenizer of a file; ``plain`` reads control strings as ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = plain
    return loaded


@functools.lru_cache(maxsize=4)
def ranks(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The same vocabulary for the faster library, from the rank file beside ``path``; bytes of each id."""
    with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
        merged = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(merged.values()) + 1, np.int64)
    sizes[list(merged.values())] = [len(token) for token in merged]
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=merged, special_tokens={}), sizes


def _closes(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Whether a character ending in these two bytes is surely not white space of any kind."""
    ascii = (last < 0x80) & ~ts.WHITE_SPACE[last] & ((last < 0x1C) | (last > 0x1F))
    return ascii | (last >= 0x80) & (before >= 0xC3) & (before < 0xE0)  # two-byte characters from U+00C0 on


def _units(run: ts.Run) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches that begin at a text or at white space after a word.

    No token reaches across such a place. White space after a character that
    could itself be white space beyond ASCII doesn't begin a stretch.
    """
    data = run.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = ts.row_starts(run)
    before = np.concatenate([data[:1], data[:-2]]) if len(data) > 1 else data[:0]
    cut[1:] |= ts.WHITE_SPACE[data[1:]] & _closes(data[:-1], before)
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))


def _encode_words(data: np.ndarray, lengths: np.ndarray, path: str, plain: bool):
    """Ids of many words in any order, and where each word's ids start and how many it has.

    Words that begin with white space and end with a letter are encoded in one
    go, since no token joins two of them; the ids are dealt to the words by
    their bytes. The others, and those with control strings, go one by one.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
    joined = ts.WHITE_SPACE[data[starts]] & _closes(last, before) & (lengths > 1)
    own = tokenizer(path, plain)
    if not plain:
        words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
            None, pa.py_buffer(np.append(starts, ends[-1:])), pa.py_buffer(data)])
        for token in own.get_added_tokens_decoder().values():
            joined &= ~pc.match_substring(words, token.content).to_numpy(zero_copy_only=False)
    first, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    at = np.flatnonzero(joined)
    text = data[ts.ranges(starts[at], lengths[at])].tobytes().decode()
    vocabulary, sizes = ranks(path)
    pool = [vocabulary.encode_to_numpy(text, disallowed_special=())]
    edges = np.concatenate([[0], np.searchsorted(np.cumsum(sizes[pool[0]]), np.cumsum(lengths[at])) + 1])
    first[at], count[at] = edges[:-1], np.diff(edges)
    total = len(pool[0])
    for k in np.flatnonzero(~joined):
        word = data[starts[k]:ends[k]].tobytes().decode()
        pool.append(np.array(own.encode(word, add_special_tokens=False).ids, np.uint32))
        first[k], count[k] = total, len(pool[-1])
        total += len(pool[-1])
    return np.concatenate(pool).astype(np.uint32), first, count


def encode(texts: pa.Array, path: str, plain: bool = False):
    """For each run of texts: number of the first text, their ids in a row, and each text's offset in them."""
    for block in ts.runs(texts, BLOCK_BYTES):
        for first, ids, offsets in _encode_block(texts.slice(block.first, block.size), path, plain):
            yield block.first + first, ids, offsets


def _encode_block(texts: pa.Array, path: str, plain: bool):
    parts = [(run, *_units(run)) for run in ts.runs(texts)]
    codes, distinct = pd.factorize(np.concatenate([ts.range_hashes(r.data, s, e) for r, s, e in parts]))
    places = np.zeros(len(distinct), np.int64)
    places[codes[::-1]] = np.arange(len(codes))[::-1]  # first place of each word; they ascend
    data, lengths, at, done = [], [], 0, 0
    for run, starts, ends in parts:
        new = places[done:np.searchsorted(places, at + len(starts))] - at
        at, done = at + len(starts), done + len(new)
        lengths.append(ends[new] - starts[new])
        data.append(run.data[ts.ranges(starts[new], lengths[-1])])
    if not len(places):
        yield from ((run.first, np.zeros(0, np.uint32), np.zeros(run.size + 1, np.int64)) for run, _, _ in parts)
        return
    ids, first, count = _encode_words(np.concatenate(data), np.concatenate(lengths), path, plain)
    at = 0
    for run, starts, _ in parts:
        own = codes[at:at + len(starts)]
        at += len(starts)
        total = np.concatenate([[0], np.cumsum(count[own])])
        yield run.first, ids[ts.ranges(first[own], count[own])], total[np.searchsorted(starts, run.offsets)]


@functools.lru_cache(maxsize=4)
def _spellings(path: str) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, sizes = ranks(path)
    known = np.flatnonzero(sizes)
    return np.frombuffer(b"".join(vocabulary.decode_single_token_bytes(int(i)) for i in known), np.uint8), np.cumsum(sizes) - sizes


def decode(ids: np.ndarray, path: str) -> str:
    """Text of ordinary ids; the ids of a whole text give that text."""
    data, starts = _spellings(path)
    return data[ts.ranges(starts[ids], ranks(path)[1][ids])].tobytes().decode()
