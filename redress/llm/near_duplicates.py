"""Near-duplicate texts: a join on the Jaccard similarity of word n-grams.

Texts with the same set of n-grams form one set, however many there are, and
only distinct sets are compared. MinHash bands propose pairs. Within a band's
bucket a pair's hash values are compared a few at a time, and the pair is
dropped as soon as the posterior probability that its similarity reaches the
threshold falls below ``TOLERANCE`` (all similarities being equally likely at
first). What is left links sets into families, inside which all similarities
are computed exactly.

Buckets and families of any size are dealt over tasks in blocks of
``BLOCK`` sets, and tasks return counts and linking trees, never all pairs.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.llm import textscan as ts
from redress.operators.components import component_roots
from redress.operators.joins import materialize, sized_broadcast

SIZE = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5
STEP = 25
TOLERANCE = 1e-5
BLOCK = 512
_FACTORS = np.random.default_rng(11).integers(0, 2**32, (2, BANDS * ROWS), np.uint32) | np.uint32(1)


def shingles(run: ts.Run, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as sorted hashes, and where each text's begin.

    A text with fewer than ``size`` words has one n-gram, all its words.
    """
    found = ts.words(run)
    hashes = ts.range_hashes(run.data, found.starts, found.ends)
    grams = ts.window_hashes(hashes, size)
    inside = found.rows[:len(grams)] == found.rows[size - 1:][:len(grams)]
    keys, rows = grams[inside], found.rows[:len(grams)][inside]
    number = np.bincount(found.rows, minlength=run.size)
    begin = np.cumsum(number) - number
    for row in np.flatnonzero((number > 0) & (number < size)):
        own = ts.window_hashes(hashes[begin[row]:begin[row] + number[row]], int(number[row]))
        keys, rows = np.append(keys, own), np.append(rows, row)
    order = np.lexsort((keys, rows)) if len(keys) else np.zeros(0, np.int64)
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.searchsorted(rows[new], np.arange(run.size + 1))


def signatures(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Least value of each hash function over each set that isn't empty."""
    full = np.flatnonzero(np.diff(offsets))
    short = (keys >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(offsets) - 1, BANDS * ROWS), np.uint32)
    for k, (factor, addend) in enumerate(_FACTORS.T):
        if len(full):
            out[full, k] = np.minimum.reduceat(short * factor + addend, offsets[full])
    return out


def set_keys(keys: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """128-bit digest of each set; none for an empty one."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(v, dtype=np.uint64)])[offsets] for v in (keys, ts.mix(keys))]
    digest = np.stack([np.diff(s) for s in sums], 1)
    return [d.tobytes() if n else None for d, n in zip(digest, np.diff(offsets))]


@functools.cache
def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that keep a pair.

    With m equal values the posterior chance of reaching the threshold is that
    of at most m successes in compared + 1 trials of chance ``threshold``.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def surviving(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the pairs of signatures that no comparison step drops."""
    out = np.zeros((len(left), len(right)), bool)
    for first in range(0, len(left), 64):
        strip = left[first:first + 64]
        a, b = np.divmod(np.arange(len(strip) * len(right)), len(right))
        equal = np.zeros(len(a), np.int16)
        for at in range(0, BANDS * ROWS, STEP):
            equal += (strip[a, at:at + STEP] == right[b, at:at + STEP]).sum(1, dtype=np.int16)
            keep = equal >= least_matches(at + STEP, threshold)
            a, b, equal = a[keep], b[keep], equal[keep]
        out[first + a, b] = True
    return out


def tree(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the rows and columns that ``linked`` connects; both number the same nodes."""
    left = np.ones(len(linked), bool)
    links = []
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root] = False
        todo = [root]
        while todo:
            node = todo.pop()
            new = np.flatnonzero(linked[node] & left)
            left[new] = False
            links += [(node, int(n)) for n in new]
            todo += new.tolist()
    return links


def _blocks(members: DataFrame, group: str, count: str) -> DataFrame:
    """Send each member of a group to every pair of blocks that its own block is in.

    Adds ``_task``, the pair, and ``_side``: 0 in the first block, 1 in the second.
    """
    blocks = F.ceil(F.col(count) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks)
    with_own = members.withColumn("_own", own.cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return (with_own.withColumn("_side", (F.col("_own") > F.col("_other")).cast("int"))
            .withColumn("_task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other"))


def _groups(batches, key: str):
    """Tables of equal ``key`` from batches sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        keys = table[key].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1]) if len(keys) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(edges[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _links(batches, threshold: float):
    """Linking trees over the pairs of each bucket that survive."""
    for group in _groups(batches, "_task"):
        if group.num_rows < 2:
            continue
        names = group["set_key"].to_pylist()
        values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(len(names), -1)
        links = tree(surviving(values, values, threshold))
        yield pa.RecordBatch.from_arrays([pa.array([names[a] for a, _ in links], pa.binary()),
                                          pa.array([names[b] for _, b in links], pa.binary())], names=["src", "dst"])


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of common members of every two sets."""
    codes, distinct = pd.factorize(np.concatenate(sets))
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(codes, minlength=len(distinct)) > 1
    place = np.cumsum(shared) - 1
    rows, at = rows[shared[codes]], place[codes[shared[codes]]]
    order = np.argsort(at, kind="stable")
    rows, at = rows[order], at[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), columns):
        part = slice(*np.searchsorted(at, [first, first + columns]))
        member = np.zeros((len(sets), columns), np.float32)
        member[rows[part], at[part] - first] = 1
        out += member @ member.T
    return out


def _verify(batches, threshold: float):
    """For each set of a block its links to the other block's sets, and linking trees."""
    for group in _groups(batches, "_task"):
        names, side = group["set_key"].to_pylist(), group["_side"].to_numpy()
        copies = group["copies"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["members"].to_pylist()]
        common = overlaps(sets)
        sizes = np.array([len(s) for s in sets], np.float32)
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        across = linked & (side[:, None] != side[None, :]) if side.any() else linked
        parent = {b: a for a, b in tree(across)}
        yield pa.RecordBatch.from_arrays([
            pa.array(names, pa.binary()), pa.array((across @ copies).astype(np.int64)),
            pa.array([names[parent[k]] if k in parent else None for k in range(len(names))], pa.binary())],
            names=["set_key", "links", "linked_to"])


def _in_groups(rows: DataFrame, work, schema: str) -> DataFrame:
    return rows.repartition("_task").sortWithinPartitions("_task").mapInArrow(work, schema)


def near_duplicates(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                    threshold: float = THRESHOLD) -> DataFrame:
    """Classes of near-duplicate texts: ``keep``, ``class_id``, ``n_links``, ``stays``.

    Two texts are linked if their sets of five-word n-grams have a Jaccard
    similarity of at least ``threshold``; a class holds all texts that links
    connect. ``class_id`` is the least ``keep[0]`` of the class, ``n_links``
    counts the other documents linked to this one, copies included, and
    ``stays`` marks one document of each class. A text without words, or null,
    is a class of its own; repeated rows are copies.
    """
    def scan(batches):
        for batch in batches:
            for run in ts.runs(batch.column(len(keep))):
                keys, offsets = shingles(run)
                found = signatures(keys, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(run.first, run.size) for c in batch.columns[:-1]),
                     pa.array(set_keys(keys, offsets), pa.binary()),
                     pa.array([s.tobytes() for s in found], pa.binary())], names=[*keep, "set_key", "signature"])

    def collect(batches):
        for batch in batches:
            for run in ts.runs(batch.column(0)):
                keys, offsets = shingles(run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_keys(keys, offsets), pa.binary()),
                     pa.array([keys[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    names=["set_key", "members"])

    name = keep[0]
    chosen = docs.select(*keep, F.col(text).alias("_text"))
    schema = docs.select(*keep).schema.add("set_key", "binary").add("signature", "binary")
    scanned = materialize(chosen.mapInArrow(scan, schema).withColumn("_row", F.monotonically_increasing_id()))
    sets = materialize(scanned.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.count("*").alias("copies"), F.min(name).alias("least_id"), F.min("signature").alias("signature")))

    bands = F.posexplode(F.array(*[F.xxhash64(F.expr(f"substring(signature, {4 * ROWS * k + 1}, {4 * ROWS})"), F.lit(k))
                                   for k in range(BANDS)])).alias("band", "bucket")
    banded = sets.select("set_key", bands).drop("band")
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = banded.join(crowded, "bucket").join(sets.select("set_key", "signature"), "set_key")
    links = _in_groups(_blocks(members, "bucket", "members").select("_task", "set_key", "signature"),
                       lambda batches: _links(batches, threshold), "src binary, dst binary")
    roots = component_roots(links)
    family = roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct())
    sizes = family.groupBy("root").agg(F.count("*").alias("size"))
    family = materialize(family.join(sizes, "root").join(
        sets.select(F.col("set_key").alias("id"), "copies", "least_id"), "id").withColumnRenamed("id", "set_key"))

    wanted = sized_broadcast(family.select(F.col("least_id").alias("_id")).distinct(), 4_000_000)
    texts = docs.select(F.col(name).alias("_name"), F.col(text).alias("_text")).join(
        wanted, F.col("_name").eqNullSafe(F.col("_id")), "left_semi").select("_text")
    members = texts.mapInArrow(collect, "set_key binary, members binary").dropDuplicates(["set_key"])
    verified = materialize(_in_groups(
        _blocks(family.join(members, "set_key"), "root", "size").select("_task", "_side", "set_key", "copies", "members"),
        lambda batches: _verify(batches, threshold), "set_key binary, links long, linked_to binary"))
    classes = component_roots(verified.where(F.col("linked_to").isNotNull()).select(
        F.col("set_key").alias("src"), F.col("linked_to").alias("dst")))

    counted = (verified.groupBy("set_key").agg(F.sum("links").alias("links"))
               .join(classes.withColumnRenamed("id", "set_key"), "set_key", "left"))
    grouped = (sets.drop("signature").join(counted, "set_key", "left")
               .withColumn("_class", F.coalesce("root", "set_key")))
    first = grouped.groupBy("_class").agg(F.min("least_id").alias("class_id"), F.min("set_key").alias("_first"))
    grouped = grouped.join(first, "_class").select(
        "set_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("set_key") == F.col("_first")).alias("_leads"))
    leading = scanned.groupBy("set_key").agg(F.min("_row").alias("_first_row"))
    return (scanned.drop("signature").join(grouped.join(leading, "set_key"), "set_key", "left")
            .select(*keep, F.when(F.col("set_key").isNull(), F.col(name)).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce(F.col("_leads") & (F.col("_row") == F.col("_first_row")), F.lit(True)).alias("stays")))
