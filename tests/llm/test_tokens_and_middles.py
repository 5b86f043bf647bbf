"""Byte-pair ids against the tokenizer's own library, and rearranged texts against plain string work (texts are made up)."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard

from redress.llm import byte_pairs, fill_in_middle, frames, tokens
from redress.llm import textscan as ts

RNG = random.Random(11)
PARTS = ["'", "s", "re", "ve", "ll", "'s", "'re", "'LL", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!", "中", "　", "\x1c",
         "\u0085", "x", "<|endoftext|>", "d", "m", "🙂", "ᲊ", "word", " and"]
TEXTS = [None, "", " ", "a", "'", "it's 'tis we'll'd", "tail  ", "a" * 3000, "ab" * 500,
         "".join(RNG.choices("etaoin", k=20_000)), "word " * 30_000, *("".join(RNG.choices(PARTS, k=RNG.randint(1, 30))) for _ in range(3000))]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.MULTILINGUAL)


def test_ids_are_those_of_the_library(path):
    library = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=byte_pairs.ranks(path), special_tokens={})
    for limit in (40, 1 << 21):
        for run in ts.runs(pa.array(TEXTS), limit):
            ids, offsets = byte_pairs.encode_run(run, path)
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                assert ids[a:b].tolist() == library.encode_ordinary(TEXTS[run.first + k] or "")


def test_every_part_of_the_vocabulary_is_one_id(path):
    parts = byte_pairs.ranks(path)
    ids, counts = byte_pairs.join_many(np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts]), path)
    assert ids.tolist() == list(parts.values()) and (counts == 1).all()


def test_texts_come_back_from_their_ids(spark, path):
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(TEXTS[:200])] + [(None, "x", None)],
                                 "doc_id long, text string, tokens string")
    encoded = byte_pairs.encode(docs, path)
    assert encoded.columns == ["doc_id", "tokens"]
    for row in byte_pairs.decode(encoded, path).collect():
        assert bytes(row["decoded"]).decode() == ("x" if row["doc_id"] is None else TEXTS[row["doc_id"]] or "")
    for row in encoded.limit(60).collect():  # the offsets alone give the text of any range of ids
        ends = row["tokens"]["ends"]
        assert not ends or ends[-1] == len((TEXTS[row["doc_id"]] or "").encode())
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), path), path).count() == 0


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_rearranged(key, text: str) -> tuple:
    units = UNIT.findall(text)
    h = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(h[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    spm = h[3] % 100 < 80
    made = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), made


def test_rearranged_texts_match_plain_string_work(spark):
    rows = [(k, t) for k, t in enumerate([*TEXTS[:600], "has <P> itself", *["one  two　three\n <P", " é ü"] * 40])]
    rows += [(None, "no key"), rows[9], rows[9]]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, form string")
    for size in (50, frames.FRAME_BYTES):  # small frames, so that cuts go through and between them
        marked = docs.selectExpr("*", "coalesce(text rlike '<[PSM]>', false) has_mark")
        stored = frames.store(marked, size=size)
        got = fill_in_middle.fill_in_middle(stored).collect()
        made = sorted((str(r["doc_id"]), r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"],
                       b"".join(frames.read(r["output"])).decode()) for r in got)
        assert made == sorted((str(k), *plain_rearranged(k, t or "")) for k, t in rows)
        back = sorted((str(r["doc_id"]), b"".join(frames.read(fill_in_middle.restore(r["output"], r["form"]))).decode()) for r in got)
        assert back == sorted((str(k), t or "") for k, t in rows)
    assert fill_in_middle.fill_in_middle(fill_in_middle.store(docs.limit(0))).count() == 0


def test_marks_in_texts_are_noticed_and_frames_form_a_stream(spark):
    docs = spark.createDataFrame([("a <M> b",), ("a <m> b " * 20_000,), (None,)], "text string")
    rows = fill_in_middle.store(docs).collect()
    assert [r["has_mark"] for r in rows] == [True, False, False]
    assert len(rows[1]["frames"]) == 3
    stream = b"".join(f["data"] for f in rows[1]["frames"])
    with zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True) as reader:
        assert reader.read().decode() == "a <m> b " * 20_000
