"""Texts as compressed frames that can be read one by one.

A stored text is a list of Zstandard frames. Each is compressed on its own and
says how many units (words with the white space before them) and characters it
holds. Running totals of the units tell which frame a unit is in, so that a
long text can be cut at any unit while all frames but one stay compressed. The
frames of a text written one after the other are an ordinary ``.zst`` stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from redress.llm import textscan as ts

FRAME_BYTES = 1 << 16  # a frame ends with the first unit that reaches this size
FRAMES = "array<struct<units:int,chars:int,data:binary>>"


def unit_ends(run: ts.Run) -> np.ndarray:
    """Where units end: with each word, and with the text if white space follows its last word."""
    words = ts.words(run)
    filled = run.offsets[1:][np.diff(run.offsets) > 0]
    return np.union1d(words.ends, filled)


def characters(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def compress(data: np.ndarray | bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1, write_checksum=False).compress(memoryview(data))


def split(run: ts.Run, size: int = FRAME_BYTES) -> Iterator[list[dict]]:
    """Frames of each text of a run; an empty text has none."""
    ends = unit_ends(run)
    bounds = np.searchsorted(ends, run.offsets, "right")
    for row in range(run.size):
        own, at, out = ends[bounds[row]:bounds[row + 1]], int(run.offsets[row]), []
        done = 0
        while done < len(own):
            last = min(int(np.searchsorted(own, at + size)), len(own) - 1)
            data = run.data[at:own[last]]
            out.append({"units": last + 1 - done, "chars": characters(data), "data": compress(data)})
            at, done = int(own[last]), last + 1
        yield out


def store(docs: DataFrame, text: str = "text", name: str = "frames", size: int = FRAME_BYTES) -> DataFrame:
    """Replace the column ``text`` by ``name``, its compressed frames in order.

    A null or empty text has no frames. A column called ``name`` is replaced;
    all others and repeated rows stay. Write the result as a table to cut or
    read the texts later without compressing them again.
    """
    kept = [c for c in docs.columns if c not in (text, name)]
    kind = pa.list_(pa.struct([("units", pa.int32()), ("chars", pa.int32()), ("data", pa.binary())]))

    def add(batches):
        for batch in batches:
            for run in ts.runs(batch.column(len(kept))):
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(run.first, run.size).columns[:-1], pa.array(list(split(run, size)), kind)],
                    names=[*kept, name])

    chosen = docs.select(*kept, F.col(text).alias("_text"))
    return chosen.mapInArrow(add, docs.select(*kept).schema.add(name, DataType.fromDDL(FRAMES)))


def read(frames: Iterable[bytes]) -> Iterator[bytes]:
    """Contents of compressed frames, one at a time."""
    reader = zstandard.ZstdDecompressor()
    return (reader.decompress(frame) for frame in frames)


def digest(frames: Iterable[bytes]) -> str:
    """SHA-256 of the text that frames hold together, never expanded as a whole."""
    total = hashlib.sha256()
    for part in read(frames):
        total.update(part)
    return total.hexdigest()


def cut(frames: list[dict], units: int) -> tuple[list[dict], list[dict]]:
    """Frames before and after the first ``units`` units; only a frame that the cut goes through is read."""
    totals = np.cumsum([0] + [f["units"] for f in frames])
    at = int(np.searchsorted(totals, units, "right")) - 1
    inside = units - int(totals[at])
    if not inside:
        return frames[:at], frames[at:]
    data = np.frombuffer(next(read([frames[at]["data"]])), np.uint8)
    end = unit_ends(ts.Run(0, data, np.array([0, len(data)])))[inside - 1]
    halves = [{"units": n, "chars": characters(part), "data": compress(part)}
              for n, part in ((inside, data[:end]), (frames[at]["units"] - inside, data[end:]))]
    return [*frames[:at], halves[0]], [halves[1], *frames[at + 1:]]
