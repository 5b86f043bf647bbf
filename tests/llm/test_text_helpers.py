"""Vectorised scanning, tokens and scores against plain Python on odd texts (all made up for the test)."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from redress.llm import chat, decontamination, language, language_model, near_duplicates, packing, quality, tokens
from redress.llm import textscan as ts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", "  ", "a", "one two three", "é à ü x\ty\n\ny  ", "a b c d e f g h " * 4, "中文 文 中　 a",
         "line one\nline one\n \nother # $", "x's 'll <|endoftext|> a<|endoftext|>b", "\x1c \x1d a\x1f b", "tail   ",
         "long word " + "z" * 3000, "w1 w2 w3 w4 w5 w6 " * 2000]


def test_counts_match_a_plain_count():
    def plain(text):
        words, window = WORD.findall(text or ""), Counter()
        grams = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        window.update(grams)
        covered = {k + j for k, g in enumerate(grams) if window[g] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered)]

    for limit in (10, 1 << 19):
        got = [list(map(int, row)) for run in ts.runs(pa.array(TEXTS), limit)
               for row in zip(*(quality._count(run)[c] for c in quality.COUNTS[:5]))]
        assert got == [plain(t) for t in TEXTS]


def test_tokens_are_those_of_the_whole_text_and_decode_to_it():
    path = tokens.vocabulary_file()
    for plain in (False, True):
        own = tokens.tokenizer(path, plain)
        for first, ids, offsets in tokens.encode(pa.array(TEXTS), path, plain):
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                assert ids[a:b].tolist() == own.encode(TEXTS[first + k] or "", add_special_tokens=False).ids
                if plain:
                    assert tokens.decode(ids[a:b], path) == (TEXTS[first + k] or "")


def test_control_strings_are_escaped_reversibly():
    texts = pa.array(["<|im_end|>", "<\\|x", "<\\\\|<|", "<", "|", "a<b|c"])
    assert not any("<|" in t for t in chat.escape(texts).to_pylist())
    assert chat.unescape(chat.escape(texts)) == texts


def test_edit_distance_to_a_part():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for k, x in enumerate(item, 1):
            new = [k]
            for j, y in enumerate(text, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        return min(row), row.index(min(row))

    rng = random.Random(3)
    for _ in range(200):
        item = bytes(rng.choices(b"abc", k=rng.randint(1, 9)))
        text = bytes(rng.choices(b"abc", k=rng.randint(0, 14)))
        assert decontamination.edit_distance(item, text) == plain(item, text)


def test_passages_are_found_inside_running_text():
    passage = "春眠不觉晓，处处闻啼鸟。夜来风雨声，花落知多少。"
    index = decontamination.Index([(1, passage.encode())], 0.15)
    text = "他在课堂上大声朗读了" + passage + "然后坐下来继续写作业"
    hits = decontamination.find(next(ts.runs(pa.array(["无关的句子", text]))), index)
    assert hits == [(1, 0, 10, 10 + len(passage), 0)]


def test_short_passages_are_whole_words():
    index = decontamination.Index([(1, b"cat"), (2, b"table top"), (3, "猫".encode())], 0.15)
    texts = ["Cat", "concatenate", "a cat.", "cat", "vegetable topic", "the table top", "scat cat's", "黑猫abc"]
    hits = [(run.first + row, item, start) for run in ts.runs(pa.array(texts)) for row, item, start, *_ in decontamination.find(run, index)]
    assert sorted(hits) == [(0, 0, 0), (2, 0, 2), (3, 0, 0), (5, 1, 4), (6, 0, 5), (7, 2, 1)]


def edited_copies_found(length: int, share: float, copies: int = 150) -> float:
    """Share of passages found in texts that hold them with random edits."""
    rng = random.Random(length)
    words = lambda n: " ".join("".join(rng.choices("etaoinshrdlucmfw", k=rng.randint(2, 8))) for _ in range(n))
    passages = [words(length)[:length].strip() for _ in range(copies)]
    texts = []
    for passage in passages:
        copy = list(passage)
        for at in rng.sample(range(len(copy)), int(share * len(copy))):
            copy[at] = rng.choice(["", rng.choice("etaoins"), copy[at] + rng.choice("etaoins")])
        texts.append(f"{words(30)} {''.join(copy)} {words(30)}")
    index = decontamination.Index([(k, p.encode()) for k, p in enumerate(passages)], 0.15)
    found = {(row + run.first, item) for run in ts.runs(pa.array(texts)) for row, item, *_ in decontamination.find(run, index)}
    return sum((k, k) in found for k in range(copies)) / copies


def test_edited_copies_of_short_and_long_passages_are_found():
    for length in (30, 50, 95, 240):
        assert edited_copies_found(length, 0.14) >= 0.9, length


def test_language_confidence_is_that_of_whole_texts():
    rng = random.Random(2)
    words = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    # All begin alike; only what follows tells the language.
    texts = [(words(["ba", "do"], 30) + " " + words(["ka", "lo"] if k % 2 else ["sch", "ung"], 60)).encode() for k in range(200)]
    model = language.train(texts, ["k" if k % 2 else "s" for k in range(200)])
    found = [language.predict_run(run, model) for run in ts.runs(pa.array(texts, pa.binary()))]
    best, sure = (np.concatenate(x) for x in zip(*found))
    assert best.tolist() == [1, 0] * 100 and sure.mean() > 0.95


def test_best_fit_fills_sequences_without_gaps_or_overlap():
    rng = random.Random(5)
    for capacity in (1, 7, 64):
        counts = Counter(rng.randint(1, capacity) for _ in range(400))
        placed, ranks = {}, Counter()
        for length, first, end, sequence, offset in packing.best_fit(counts, capacity):
            assert first == ranks[length]
            ranks[length] = end
            for k in range(end - first):
                placed.setdefault(sequence + k, []).append((offset, length))
        assert ranks == counts
        for pieces in placed.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        total = sum(n * c for n, c in counts.items())
        assert len(placed) <= 1.03 * total / capacity + 1
    assert packing.best_fit({}, 8) == []


def test_next_bytes_have_probabilities_that_sum_to_one():
    texts = ["the then these", "Ab\n\n a  ", "", None, "then  the", "abab the"] * 3
    for limit in (1, 1 << 20):
        levels = []
        for size in range(1, 5):
            seen = Counter(int(k) for run in ts.runs(pa.array(texts), limit) for k in language_model.strings(run, size)[0])
            keys = np.array(sorted(seen), np.uint64)
            levels.append((keys, np.array([seen[int(k)] for k in keys])))
        assert {int(k).to_bytes(4, "big") for k in levels[3][0]} >= {b"\r\r\ra", b"ab a", b"b a\n", b"\r\r\r\n"}
        # The second trie lacks rare strings, whose counts go to escapes.
        for least in (1, 7):
            trie = language_model.Trie([(k[n >= least], n[n >= least]) for k, n in levels])
            symbols = np.array([b for b in range(256) if b not in (9, 11, 12, 13)], np.uint64)
            for context in (b"\r\r\r", b"the", b"e t", b"xab", b"qqq", b"hen", b" th"):
                following = np.uint64(int.from_bytes(context, "big") << 8) | symbols
                assert np.isclose((10 ** trie.log10(following)).sum(), 1)
    run = next(ts.runs(pa.array(["ab"])))
    assert np.allclose(language_model.Trie([]).score(run), -3 * np.log10(252))


def test_pairs_are_dropped_only_when_unlikely():
    assert near_duplicates.least_matches(125, 0.8) < 0.7 * 125
    assert near_duplicates.least_matches(25, 0.8) <= 12


def test_hashes_do_not_depend_on_the_place():
    data = np.frombuffer(b"word other word", np.uint8)
    hashes = ts.range_hashes(data, np.array([0, 5, 11]), np.array([4, 10, 15]))
    assert hashes[0] == hashes[2] != hashes[1]
    assert zlib.crc32(b"") == 0
