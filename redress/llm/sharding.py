"""Shards of equal bytes by histogram sort.

Rows are ordered by a key that starts with their group, so equal groups lie
together. Shard boundaries are found without sorting: each round counts the
exact bytes below a few hundred candidate boundaries around every wanted cut,
then looks closer between the two that enclose it. The rows move once, when
all boundaries are known.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.llm.numbering import number_rows
from redress.operators.joins import materialize

#: Low bits of the key that tell the rows of one group apart.
ROW_BITS = 32
KEY_END = 1 << 62


@dataclasses.dataclass
class Cut:
    """A wanted boundary: ``below`` bytes have keys under ``low``; the cut is in [low, high)."""

    target: float
    low: int = 0
    high: int = KEY_END
    below: int = 0
    at: int | None = None


def _probe_index(key: Column, cuts: list[Cut], probes: int) -> tuple[Column, list[int]]:
    """For each cut whose range holds the key, the interval between probes it is in; their widths."""
    unit = [1 << ROW_BITS if c.high - c.low > 1 << ROW_BITS else 1 for c in cuts]
    steps = [-(-(c.high - c.low) // (probes * u)) * u for c, u in zip(cuts, unit)]
    inside = [F.when((key >= c.low) & (key < c.high), F.struct(
        F.lit(k).alias("cut"), F.expr(f"(_key - {c.low}L) div {step}L").alias("probe")))
        for k, (c, step) in enumerate(zip(cuts, steps))]
    return F.filter(F.array(*inside), lambda x: x.isNotNull()), steps


def find_cuts(keyed: DataFrame, shards: int, tolerance: float, probes: int = 256) -> list[int]:
    """Keys that split ``keyed(_key, _size)`` into ``shards`` ranges of near-equal bytes.

    A cut is accepted between two groups if the bytes below it are within
    ``tolerance`` of a shard's share; a group too large for that is cut inside.
    """
    total = keyed.agg(F.sum("_size")).first()[0] or 0
    share = total / shards
    cuts = [Cut(share * (k + 1)) for k in range(shards - 1)]
    while pending := [c for c in cuts if c.at is None]:
        index, steps = _probe_index(F.col("_key"), pending, probes)
        counted = (keyed.select(F.explode(index).alias("at"), "_size")
                   .groupBy("at.cut", "at.probe").agg(F.sum("_size").alias("bytes")).collect())
        found: list[dict[int, int]] = [{} for _ in pending]
        for row in counted:  # at most (shards - 1) * probes rows
            found[row["cut"]][row["probe"]] = row["bytes"]
        for cut, step, sizes in zip(pending, steps, found):
            edge, low = cut.low, cut.below
            for probe, size in sorted(sizes.items()):
                edge = cut.low + probe * step
                if low + size >= cut.target:
                    break
                low += size
            else:
                size = 0
            options = [(abs(low - cut.target), edge), (abs(low + size - cut.target), edge + step)]
            best = min(options)
            if best[0] <= tolerance * share or step == 1 or not sizes:
                cut.at = best[1]
            else:
                cut.low, cut.high, cut.below = edge, edge + step, low
    return [c.at for c in cuts]


def shard_by_bytes(rows: DataFrame, size: str, group: Column, shards: int = 8,
                   tolerance: float = 0.002, rows_per_part: int = 50_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within a shard).

    The sums of ``size`` over the shards differ by no more than twice
    ``tolerance`` of a shard, or by the largest row where that is more. Rows
    with equal ``group`` share a shard unless the group is cut by a boundary
    that cannot be met otherwise. Repeated rows are placed one by one; a null
    group is a group; an empty table stays empty.
    """
    names = rows.columns
    clash = [c for c in names if c in ("shard", "slot") or c.startswith("_")]
    if clash:
        raise ValueError(f"columns with reserved names: {clash}")
    keyed = materialize(
        rows.withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_size", F.col(size).cast("long"))
        .withColumn("_key", F.shiftleft(F.xxhash64(group).bitwiseAND(F.lit((1 << 30) - 1)), ROW_BITS)
                    .bitwiseOR(F.xxhash64("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))))
    cuts = find_cuts(keyed.select("_key", "_size"), shards, tolerance)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("_key") >= cut).cast("int")
    return number_rows(keyed.withColumn("shard", shard), "shard", "slot", rows_per_part).select(*names, "shard", "slot")
