"""Spelling variants against a comparison of all pairs of words (the words are made up for the test)."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from redress.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter leads from ``a`` to ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def plain_variants(counts: dict[str, int]) -> list[tuple]:
    best, number = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        number[word] = len(others)
        top = min(others, key=lambda w: (-counts[w], w), default=None)
        best[word] = top if top and counts[top] >= 2 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while best[root]:
            root = best[root]
        rows.append((word, best[word], root, n, number[word], counts.get(best[word])))
    return sorted(rows)


@pytest.mark.parametrize("group_words", [3, 4096])  # the smaller one splits nearly all groups
def test_variants_match_a_comparison_of_all_pairs(spark, group_words):
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(500)} | {"x" * 3000, "x" * 3001, "x" * 2999 + "y"}
    counts = {w: int(rng.paretovariate(0.7)) + 3 for w in sorted(words)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling.spelling_variants(frame, group_words=group_words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == plain_variants(counts)


def test_words_are_counted_in_odd_texts(spark):
    texts = [None, "", "12 _", "Straße STRASSE straße", "Éclair éclair", "tiny Tiny tiny", "strasse's", "StraßeX" * 2000] * 3
    got = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {r["word"]: r["n"] for r in got.collect()} == Counter(
        {"straße": 6, "strasse": 6, "Éclair": 3, "éclair": 3, "straßex" * 2000: 3})
    assert spelling.spelling_variants(got.limit(0)).count() == 0
