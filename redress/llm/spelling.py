"""Words that are spelled almost like another one, and the spelling that most texts use.

Two words are near if one inserted, deleted or replaced letter leads from one to
the other. Near words of which the shorter has ``s`` letters agree either in
their first ``s // 2`` letters or in their last ``s - s // 2``. So every word
goes to the few groups named by such a beginning or end, and only words of a
group are compared.

Within a group, a bit stands for each word, and there is a set of bits for each
letter at each position. One pass over the letters of a word updates four sets,
64 words at a time: the words that agree so far, and those with one letter
replaced, one more or one less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.operators.joins import materialize, sized_broadcast

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GROUP_WORDS = 4096  # larger groups are compared in parts of about this size
BLOCK_LETTERS = 1 << 14  # of the words that are compared at once, unless one group has more


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Each ``word`` and the number of times ``n`` that it occurs: longest runs of Latin letters, A to Z in lower case.

    Shorter and rarer words are left out. A null text has no words.
    """
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    words = found.where(F.length("word") >= least_letters).select(F.translate("word", UPPER, UPPER.lower()).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _groups(words: DataFrame, group_words: int) -> DataFrame:
    """A row for each word and group: near words have a group in common, and ``shorter`` is the lesser of their lengths.

    A group of more than ``group_words`` words is dealt into parts, and every
    part of it asks every part: ``asks`` and ``listed`` say on which side a row is.
    """
    length = F.length("word")
    shorter = F.explode(F.array(length, length - 1)).alias("shorter")
    half = F.floor(F.col("shorter") / 2).cast("int")
    begins = F.struct(F.lit(False).alias("ends"), F.xxhash64("shorter", F.substring("word", F.lit(1), half)).alias("group"))
    tail = F.col("shorter") - half
    ends = F.struct(F.lit(True).alias("ends"), F.xxhash64("shorter", F.substring("word", length - tail + 1, tail)).alias("group"))
    rows = (words.select("word", "n", shorter).withColumn("side", F.explode(F.array(begins, ends)))
            .select("word", "n", "shorter", "side.ends", "side.group"))
    large = materialize(rows.groupBy("ends", "group").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > group_words)
                        .select("ends", "group", F.ceil(F.col("size") / group_words).cast("int").alias("parts")))
    dealt = rows.join(sized_broadcast(large, 1_000_000), ["ends", "group"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.hash("word"), F.col("parts"))
    asking = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
        (own * F.col("parts") + k).alias("cell"), F.lit(True).alias("asks"), (k == own).alias("listed")))
    listed = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != own), lambda k: F.struct(
        (k * F.col("parts") + own).alias("cell"), F.lit(False).alias("asks"), F.lit(True).alias("listed")))
    return dealt.withColumn("c", F.explode(F.concat(asking, listed))).select("word", "n", "shorter", "ends", "group", "c.*")


def near_words(queries: np.ndarray, words: np.ndarray, lengths: np.ndarray, alphabet: int) -> np.ndarray:
    """Bits of the ``words`` that are one letter away from each of the ``queries``, 64 words in a number.

    Both are rows of letters, numbered from 1 and followed by at least one 0.
    All queries have the same length; ``lengths`` has those of the words.
    """
    pad = -len(words) % 64
    bits = lambda flags: np.packbits(np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, pad)]), -1, bitorder="little").view(np.uint64)
    width, length = words.shape[1], int(np.count_nonzero(queries[0]))

    def sets(p: int) -> np.ndarray:
        """For each letter, the words that have it at position ``p``."""
        at = words[:, p] if 0 <= p < width else np.zeros(len(words), words.dtype)
        return bits((at == np.arange(alphabet)[:, None]) & (at > 0))

    before, here, after = sets(-1), sets(0), sets(1)
    same = np.full((len(queries), here.shape[1]), ~np.uint64(0))
    replaced, more, less = (np.zeros_like(same) for _ in range(3))
    for p in range(length):
        own = queries[:, p]
        agree = here[own]
        replaced = replaced & agree | same & ~agree
        more = (more | same) & after[own]  # the word has one letter that the query lacks
        less = less & before[own] | same  # the query has one letter that the word lacks
        same = same & agree
        before, here, after = here, after, sets(p + 2)
    return (replaced & bits(lengths == length) | (more | same) & bits(lengths == length + 1)
            | less & bits(lengths == length - 1))


def _blocks(batches) -> Iterator[pa.Table]:
    """Whole groups of one ``shorter`` length, as many as have ``BLOCK_LETTERS`` together, from sorted rows."""
    def cut(rows: pa.Table, last: bool):
        shorter, *keys = (rows[c].to_numpy() for c in ("shorter", "ends", "group", "cell"))
        new_length = np.diff(shorter, prepend=-1) != 0
        starts = np.flatnonzero(new_length | np.any([np.diff(k.astype(np.int64), prepend=0) != 0 for k in keys], 0))
        total, at = np.cumsum(shorter) - shorter, 0
        stops = np.append(starts[1:], len(rows)) if last else starts[1:]
        for stop in stops:
            if stop == len(rows) or new_length[stop] or total[stop] - total[at] >= BLOCK_LETTERS:
                yield rows.slice(at, stop - at)
                at = stop
        return rows.slice(at)

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = yield from cut(rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks(), False)
    if rest is not None and len(rest):
        yield from cut(rest, True)


def _pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of near words of the same group. Each pair of words is found in just one of its groups."""
    words = rows["word"].to_pylist()
    lengths = np.array([len(w) for w in words])
    points = np.zeros((len(words), lengths.max() + 1), np.uint32)
    points[np.arange(points.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    alphabet, letters = np.unique(points, return_inverse=True)
    letters = letters.reshape(points.shape)
    asks, listed = (np.flatnonzero(rows[c].to_numpy()) for c in ("asks", "listed"))
    found = [(asks[:0], asks[:0])]
    for length in np.unique(lengths[asks]) if len(listed) else ():
        chosen = asks[lengths[asks] == length]
        step = max(1, (1 << 23) // len(listed))  # keeps the sets small
        for part in np.split(chosen, range(step, len(chosen), step)):
            near = near_words(letters[part], letters[listed], lengths[listed], len(alphabet)).view(np.uint8)
            at, byte = np.nonzero(near)
            row, bit = np.nonzero(np.unpackbits(near[at, byte, None], -1, bitorder="little"))
            found.append((part[at[row]], listed[byte[row] * 8 + bit]))
    a, b = (np.concatenate(x) for x in zip(*found))
    group, cell, ends = (rows[c].to_numpy() for c in ("group", "cell", "ends"))
    shorter = rows["shorter"][0].as_py()
    own = (group[a] == group[b]) & (cell[a] == cell[b]) & (ends[a] == ends[b]) & (np.minimum(lengths[a], lengths[b]) == shorter)
    a, b = a[own], b[own]
    once = (points[a, :shorter // 2] == points[b, :shorter // 2]).all(1) != ends[a]
    return a[once], b[once]


def _compare(batches):
    """For each word of each group, how many near words it has there and the most frequent one."""
    for rows in _blocks(batches):
        a, b = _pairs(rows)
        _, by_name = np.unique(np.array(rows["word"].to_pylist(), object), return_inverse=True)
        n = rows["n"].to_numpy()
        order = np.lexsort((by_name[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [rows["word"].take(a[first]).combine_chunks(), pa.array(np.diff(first, append=len(a)), pa.int64()),
             pa.array(n[b[first]], pa.int64()), rows["word"].take(b[first]).combine_chunks()],
            names=["word", "n_near", "form_n", "form"])


def spelling_variants(counts: DataFrame, ratio: float = 2.0, group_words: int = GROUP_WORDS) -> DataFrame:
    """Each word's number of near words and the spelling that it probably stands for.

    ``counts`` has distinct words of at least two letters (``word``) and their
    numbers of occurrences (``n``). ``form`` is the most frequent near word (of
    equal ones the first in code-point order) if it occurs at least ``ratio``
    times as often, which has to be more than 1; else it is null, and so is its
    count ``form_n``. ``root`` is where the forms of forms end, the word itself
    if it has none. No word near a word is left out.
    """
    words = materialize(counts.select("word", F.col("n").cast("long").alias("n")))
    sorted_groups = _groups(words, group_words).repartition("group", "cell").sortWithinPartitions("shorter", "ends", "group", "cell")
    near = sorted_groups.mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    best = F.struct((-F.col("form_n")).alias("less"), "form")
    joined = (words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"),
                           F.lit(None).cast("string").alias("form"))
              .unionByName(near.withColumn("n", F.lit(None).cast("long")))
              .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                                   F.min(F.when(F.col("form").isNotNull(), best)).alias("best")))
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(joined.select("word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"),
                                      F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _ends(found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(links: DataFrame) -> DataFrame:
    """Follow links from ``word`` to ``root`` to their ends; every round doubles the steps taken."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links
