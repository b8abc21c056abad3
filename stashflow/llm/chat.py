"""Conversations as training text with a loss mask, assembled column by column.

A turn is written ``<turn>role`` newline text ``</turn>`` newline. A backslash, or
a ``<`` that would open one of the two marks, gets a backslash before it, so the
text can be read back whatever it holds. The loss mask covers the texts of
assistant turns alone.

Segment lengths, their running offsets and the place of every byte are computed
for a whole batch in NumPy; headers and contents are then copied into one
preallocated Arrow buffer.

Turns are ordered by ``turn``, ties by role and text; repeated rows stay. A null
role or text is empty; rows without a ``conv_id`` form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

OPEN, CLOSE = b"<turn>", b"</turn>\n"
SPOKEN = "assistant"
#: Bytes of text assembled at once; a longer conversation is assembled alone.
BATCH_BYTES = 4 << 20
_ESCAPE = 92
_TURN = re.compile(r"<turn>((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.DOTALL)


def _column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary column without nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _to_escape(data: np.ndarray, header: bool) -> np.ndarray:
    """Marks the bytes that need a backslash before them."""
    out = data == _ESCAPE
    if header:
        return out | (data == 10)
    for mark in (OPEN, CLOSE[:-1]):
        at = np.flatnonzero(data == mark[0])
        for k in range(1, len(mark)):
            at = at[at + k < len(data)]
            at = at[data[at + k] == mark[k]]
        out[at] = True
    return out


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """One buffer with all turns, and where each turn ends and its text starts and ends in it."""
    parts = []
    for column, header in ((roles, True), (texts, False)):
        data, offsets = _column(column)
        marked = _to_escape(data, header)
        shift = np.concatenate(([0], np.cumsum(marked)))
        parts.append((data, offsets, marked, shift, np.diff(offsets + shift[offsets])))
    head, body = parts[0][4], parts[1][4]
    ends = np.cumsum(len(OPEN) + head + 1 + body + len(CLOSE))
    body_end = ends - len(CLOSE)
    body_start = body_end - body
    buffer = pa.allocate_buffer(int(ends[-1]) if len(ends) else 0)
    out = np.frombuffer(buffer, np.uint8)
    start = body_start - 1 - head - len(OPEN)
    out[start[:, None] + np.arange(len(OPEN))] = np.frombuffer(OPEN, np.uint8)
    out[body_start - 1] = 10
    out[body_end[:, None] + np.arange(len(CLOSE))] = np.frombuffer(CLOSE, np.uint8)
    for (data, offsets, marked, shift, _), first in zip(parts, (start + len(OPEN), body_start)):
        base = np.repeat(first - offsets[:-1] - shift[offsets[:-1]], np.diff(offsets))
        place = base + np.arange(len(data)) + shift[1:]
        out[place] = data
        out[place[marked] - 1] = _ESCAPE
    return buffer, ends, body_start, body_end


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column("turns")
        sizes = np.frombuffer(turns.offsets.cast(pa.int64()).buffers()[1], np.int64, len(turns) + 1)
        weights = np.cumsum(batch.column("size").to_numpy())
        at = 0
        while at < len(turns):
            before = weights[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(weights, before + BATCH_BYTES, side="right")))
            own = turns.slice(at, end - at).flatten()
            roles = own.field("role")
            buffer, ends, low, high = assemble(roles, own.field("text"))
            first = sizes[at:end + 1] - sizes[at]
            stops = np.concatenate(([0], ends))[first]
            text = pa.LargeStringArray.from_buffers(end - at, pa.py_buffer(stops.astype(np.int64)), buffer)
            spoken = np.array([r == SPOKEN for r in roles.to_pylist()], bool)
            base = np.repeat(stops[:-1], np.diff(first))
            spans = pa.StructArray.from_arrays([pa.array((low - base)[spoken]), pa.array((high - base)[spoken])],
                                               names=["low", "high"])
            counts = np.concatenate(([0], np.cumsum(spoken)))[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").slice(at, end - at), text.cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)], names=["conv_id", "formatted", "loss"])
            at = end


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: the text of each conversation and its loss mask, as spans of UTF-8 bytes."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    filled = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    whole = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"),
                                          F.sum(F.octet_length("t.text").cast("long")).alias("size"))
    return whole.mapInArrow(_format, f"conv_id {kind}, formatted string, loss array<struct<low: long, high: long>>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]
