"""Packing tokenised documents into training sequences by best fit.

Documents are cut into pieces no longer than a sequence. Pieces of one length
are interchangeable, and so are sequences with equal gaps, so the matching
works on lengths with counts, at most one for each length up to the capacity,
whatever the number of documents. Going from long to short, all pieces of a
length sweep up to the smallest gaps that hold them; their ranks decide which
piece goes into which sequence, the gaps shrink, and the sweep repeats. The
rows themselves are ranked and placed in parallel.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.llm import tokens
from redress.llm.numbering import number_rows
from redress.operators.joins import materialize

CAPACITY = 2048
END = 0


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Tokenised documents, each closed by the id ``END``, in pieces of at most ``capacity`` ids.

    Only a longer document is cut; then all pieces but the first are full.
    Returns ``keep``, ``piece``, ``start`` (ids of the document before the
    piece), ``length`` and ``token_ids`` (little-endian 32-bit numbers). A null
    or empty text is a document of the closing id alone.
    """
    def cut(batches):
        for batch in batches:
            for first, ids, offsets in tokens.encode(batch.column(len(keep)), vocabulary):
                closed = np.insert(ids, offsets[1:], END).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                total = np.diff(offsets)
                lead = np.where(total > capacity, total % capacity, total)
                count = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begins = np.where(lead == 0, capacity, lead)[row] + (piece - 1) * capacity
                start = np.where(piece == 0, 0, begins)
                places = np.append(offsets[:-1][row] + start, offsets[-1])
                ids = pa.Array.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer((4 * places).astype(np.int32)), pa.py_buffer(closed)])
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(first + row)) for c in batch.columns[:-1]), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(np.diff(places)), ids], names=names)

    names = [*keep, "piece", "start", "length", "token_ids"]
    chosen = docs.select(*keep, F.col(text).alias("_text"))
    schema = docs.select(*keep).schema.add("piece", "integer").add("start", "long").add("length", "long")
    return chosen.mapInArrow(cut, schema.add("token_ids", "binary"))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns runs (length, first rank, end rank, first sequence, offset): the
    pieces of a length with these ranks go into consecutive sequences, all at
    the same offset.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    open_gaps: dict[int, list[tuple[int, int]]] = {}  # gap: stretches (first, end) of sequences
    gaps: list[int] = []
    sequences = 0

    def leave(gap: int, first: int, end: int) -> None:
        if gap and end > first:
            if gap not in open_gaps:
                bisect.insort(gaps, gap)
            open_gaps.setdefault(gap, []).append((first, end))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)  # the smallest gap that holds the piece
            gap = gaps[at] if at < len(gaps) else capacity
            each = gap // length  # a sequence stays the best fit until it can't hold another
            wanted = -(-left // each)
            if at < len(gaps):
                first, end = open_gaps[gap].pop()
                if not open_gaps[gap]:
                    del open_gaps[gap], gaps[at]
                taken = min(wanted, end - first)
                leave(gap, first + taken, end)
            else:
                first, taken = sequences, wanted
                sequences += taken
            full = min(taken, left // each)
            for layer in range(each):
                n = full + (taken > full and layer < left - full * each)
                if n:
                    runs.append((length, rank, rank + n, first, capacity - gap + layer * length))
                    rank += n
            rest = left - full * each if taken > full else 0
            leave(gap - each * length, first, first + full)
            leave(gap - rest * length, first + full, first + taken)
            left -= full * each + rest
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(length, ...)``, lengths from 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. Repeated rows are placed
    one by one; of an empty table nothing is placed. All other columns stay;
    their names may not start with an underscore.
    """
    stored = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}  # at most ``capacity`` rows
    if any(not n or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths have to be from 1 to {capacity}")
    runs = pieces.sparkSession.createDataFrame(
        best_fit(counts, capacity), "_length long, _first long, _end long, _sequence long, offset long")
    ranked = number_rows(stored, "length", "_rank")
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
                        & (F.col("_rank") < F.col("_end")))
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
            .select(*pieces.columns, "sequence_id", "offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces with their ``token_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(F.transform(parts, lambda p: p["token_ids"]), F.lit(b""), lambda a, b: F.concat(a, b)).alias("token_ids"))
