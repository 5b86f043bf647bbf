"""Conversations as token ids with a loss mask.

Roles and texts are encoded by themselves and joined by reserved ids, which no
text can produce. A turn reads

    <|im_start|>role<|im_sep|>text<|im_end|>

A control string that occurs in a text is written with a backslash after its
first character, and so is one that already has backslashes there, which can
be undone exactly. The mask covers the assistant's texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from redress.llm import tokens

CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def reserved(vocabulary: str) -> int:
    """First of the ids for control strings: the next after the vocabulary."""
    return tokens.tokenizer(vocabulary).get_vocab_size()


def _encoded(batch: pa.RecordBatch, column: str, vocabulary: str) -> list[np.ndarray]:
    texts = escape(pc.fill_null(batch[column], ""))
    return [ids[a:b] for _, ids, offsets in tokens.encode(texts, vocabulary, plain=True)
            for a, b in zip(offsets[:-1], offsets[1:])]


def format_chats(turns: DataFrame, vocabulary: str, learn_from: str = "assistant") -> DataFrame:
    """One row for each turn: ``conv_id``, ``start``, ``token_ids``, ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in
    order of ``turn``, ties in order of role and text, and repeated rows stay
    repeated turns. A null role or text is empty; rows without ``conv_id`` form
    one conversation. ``start`` is the turn's place among its conversation's
    tokens, so the turns in order of ``start`` make up the conversation, which
    can be of any length. Ids are little-endian 32-bit numbers, the mask has a
    byte 0 or 1 for each.
    """
    def encode(batches):
        for batch in batches:
            start, sep, end = reserved(vocabulary) + np.arange(3)
            ids, masks = [], []
            for name, role, text in zip(batch["role"].to_pylist(), _encoded(batch, "role", vocabulary),
                                        _encoded(batch, "text", vocabulary)):
                ids.append(np.concatenate([[start], role, [sep], text, [end]]).astype("<u4").tobytes())
                masks.append(bytes(len(role) + 2) + bytes([name == learn_from]) * len(text) + b"\0")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary()), pa.array(masks, pa.binary())],
                                             names=[*batch.schema.names, "token_ids", "loss_mask"])

    chosen = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    encoded = chosen.mapInArrow(encode, chosen.select("*").schema.add("token_ids", "binary").add("loss_mask", "binary"))
    before = W.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(W.unboundedPreceding, W.currentRow)
    length = F.octet_length("loss_mask").cast("long")
    return encoded.select("conv_id", (F.sum(length).over(before) - length).alias("start"), "token_ids", "loss_mask")


def read_turn(token_ids: bytes, loss_mask: bytes, vocabulary: str) -> tuple[str, str, str, int]:
    """Role, text, the text under the mask, and the number of characters when written out."""
    ids, mask = np.frombuffer(token_ids, "<u4"), np.frombuffer(loss_mask, np.int8) > 0
    start, sep, end = np.flatnonzero(ids >= reserved(vocabulary))
    written = [tokens.decode(part, vocabulary) for part in (ids[start + 1:sep], ids[sep + 1:end])]
    # The mask is read by itself: what it covers, not which role the turn has.
    learned = tokens.decode(ids[mask], vocabulary)
    return *unescape(pa.array([*written, learned], pa.string())).to_pylist(), sum(map(len, [*written, *CONTROL]))
