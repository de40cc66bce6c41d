"""Conversations as chat-formatted text, assembled as columns of bytes.

The template of one turn is::

    <|im_start|>ROLE
    TEXT<|im_end|>

followed by a line feed.  A control string inside a text would end the turn
early, so ``<``, any backslashes and ``|`` get one more backslash between
them; reading back removes it.  In roles line feeds are escaped as well.

Each batch of turns becomes one text column without a Python string per row:
numpy works out the lengths of all segments, where each starts in the result,
and from where to where its bytes go; headers and contents are copied into one
buffer that Arrow then reads as the finished column.

Null texts and null roles count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import free_name

START, AFTER_ROLE, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
# Segments from this size on are copied one by one, shorter ones all at once.
LONG_SEGMENT = 4096


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside everything that could read as a control string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*+)\|", r"<$1\\|")


def escape_role(role: Column) -> Column:
    """As :func:`escape`, and on one line: backslashes doubled, line feeds as ``\\n``."""
    doubled = F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return escape(F.replace(doubled, F.lit("\n"), F.lit("\\n")))


def unescape(text: bytes) -> bytes:
    """The text that :func:`escape` was given."""
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def unescape_role(role: bytes) -> bytes:
    """The role that :func:`escape_role` was given."""
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescape(role))


def read_turns(formatted: bytes) -> Iterator[tuple[bytes, bytes]]:
    """(role, text) of every turn of a formatted text."""
    for m in TURN.finditer(formatted):
        yield unescape_role(m[1]), unescape(m[2])


def _strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and lengths of a text column without nulls."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), ends[:-1], np.diff(ends)


def _scatter(out: np.ndarray, at: np.ndarray, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy segments ``source[start : start + length]`` to ``out[at : at + length]``."""
    for i in np.flatnonzero(length >= LONG_SEGMENT):
        out[at[i] : at[i] + length[i]] = source[start[i] : start[i] + length[i]]
    short = length < LONG_SEGMENT
    at, start, length = at[short], start[short], length[short]
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(at, length) + within] = source[np.repeat(start, length) + within]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted turns, and where each text begins and ends in its turn, in bytes."""
    rows = len(texts)
    parts = [np.frombuffer(START, np.uint8), _strings(roles), np.frombuffer(AFTER_ROLE, np.uint8), _strings(texts), np.frombuffer(END, np.uint8)]
    lengths = np.stack([p[2] if isinstance(p, tuple) else np.full(rows, len(p)) for p in parts], axis=1)
    ends = np.cumsum(lengths).reshape(lengths.shape) if rows else lengths
    starts = ends - lengths
    out = np.empty(lengths.sum(), np.uint8)
    for k, part in enumerate(parts):
        if isinstance(part, tuple):
            _scatter(out, starts[:, k], *part)
        else:
            out[starts[:, k, None] + np.arange(len(part))] = part
    offsets = np.concatenate(([0], ends[:, -1])).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_string(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return column, starts[:, 3] - offsets[:-1], ends[:, 3] - offsets[:-1]


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``turns`` (role, text, ...) with their formatted text and its loss mask.

    New columns: ``formatted`` (the turns of a conversation follow one another
    without anything between), ``loss_start`` and ``loss_end`` (the bytes of
    ``formatted`` that a model learns from; empty for other roles than
    ``learned_role``).  Clashing names get underscores.
    """
    role, text, formatted, start, end = (free_name(turns, n) for n in ("safe_role", "safe_text", "formatted", "loss_start", "loss_end"))
    safe = turns.withColumns({role: escape_role(F.col("role")), text: escape(F.col("text"))})
    kept = [f"`{c}`" for c in turns.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, first, last = assemble(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1))
            learned = np.array(batch.column(batch.num_columns - 2)) == learned_role
            columns = [*batch.columns[:-2], column.cast(pa.string()), pa.array(np.where(learned, first, 0)), pa.array(np.where(learned, last, 0))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], formatted, start, end])

    schema = turns.schema.add(formatted, "string").add(start, "long").add(end, "long")
    return safe.select(*kept, role, text).mapInArrow(run, schema)
