r"""Chat formatting: conversations as marked-up text with a loss mask, assembled column by column.

Each turn is written as ::

    <turn ROLE>
    TEXT
    </turn>

Inside texts and roles a backslash goes before every backslash and every
``<turn`` or ``</turn``, so no text can open or close a turn, and reading takes
the backslashes away again. A line break in a role is written ``\n``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import text_buffers

OPEN, OPENED, CLOSE = "<turn ", ">\n", "\n</turn>\n"
_CONTROL = r"\\|</?turn"
#: A longer conversation goes on in a further row.
ROW_BYTES = 16 << 20
_SCHEMA = "conv_id bigint, part bigint, turns bigint, formatted string, loss array<struct<start: bigint, end: bigint>>"


def escaped(texts: pa.Array) -> pa.Array:
    """``texts`` with a backslash before each backslash and turn mark; null becomes empty."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), _CONTROL, r"\\\0")


def unescaped(text: bytes) -> bytes:
    """What ``escaped`` was given."""
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], text, flags=re.S) if b"\\" in text else text


def scatter(out: np.ndarray, data: np.ndarray, offsets: np.ndarray, to: np.ndarray, step: int = 1 << 20) -> None:
    """Copy segment i of ``data`` (from ``offsets[i]`` to ``offsets[i + 1]``) to ``out[to[i]:]``, for all i at once."""
    for low in range(0, len(data), step):
        high = min(low + step, len(data))
        a, b = np.searchsorted(offsets, low, side="right") - 1, np.searchsorted(offsets, high)
        lengths = np.minimum(offsets[a + 1 : b + 1], high) - np.maximum(offsets[a:b], low)
        out[np.arange(low, high) + np.repeat(to[a:b] - offsets[a:b], lengths)] = data[low:high]


def assembled(turns: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """One row per conversation of ``turns``, which hold whole conversations one after the other."""
    n = turns.num_rows
    ids = pc.fill_null(turns.column("conv_id"), np.iinfo(np.int64).min).to_numpy()
    firsts = np.r_[0, np.flatnonzero(ids[1:] != ids[:-1]) + 1, n]
    roles = pc.replace_substring(escaped(turns.column("role")), "\n", "\\n")
    fixed = lambda mark: text_buffers(pa.array([mark] * n))
    segments = [fixed(OPEN), text_buffers(roles), fixed(OPENED), text_buffers(escaped(turns.column("text"))), fixed(CLOSE)]
    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(ends[-1, -1], np.uint8)
    for k, (data, offsets) in enumerate(segments):
        scatter(out, data, offsets, starts[:, k])
    bounds = np.r_[starts[firsts[:-1], 0], len(out)]
    spoken = pc.fill_null(pc.equal(turns.column("role"), "assistant"), False).to_numpy(zero_copy_only=False)
    origin = np.repeat(bounds[:-1], np.diff(firsts))
    spans = pa.StructArray.from_arrays([pa.array((x[:, 3] - origin)[spoken]) for x in (starts, ends)], ["start", "end"])
    masks = np.r_[0, np.cumsum(spoken)][firsts].astype(np.int32)
    return pa.record_batch({
        "conv_id": turns.column("conv_id").take(pa.array(firsts[:-1])),
        "part": pa.array(np.arange(part, part + len(firsts) - 1)),
        "turns": pa.array(np.diff(firsts)),
        "formatted": pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)),
        "loss": pa.ListArray.from_arrays(pa.array(masks), spans),
    })


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId() << 33
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        turns = pa.concat_batches([rest, batch]) if rest is not None else batch
        ids = pc.fill_null(turns.column("conv_id"), np.iinfo(np.int64).min).to_numpy()
        # The last conversation may go on in the next batch.
        other = np.flatnonzero(ids != ids[-1])
        cut = int(other[-1]) + 1 if len(other) else turns.num_rows * (turns.nbytes > ROW_BYTES)
        if cut:
            yield (done := assembled(turns.slice(0, cut), part))
            part += done.num_rows
        rest = turns.slice(cut) if cut < turns.num_rows else None
    if rest is not None:
        yield assembled(rest, part)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` for training on the assistant's texts.

    Returns ``conv_id``, ``part``, ``turns``, ``formatted`` and ``loss``: the
    byte spans of the assistant's texts in ``formatted``. A conversation is one
    row, or several in the order of ``part`` if it is very long or lies where
    the work was divided. Turns are ordered by ``turn``, then role and text,
    nulls first; repeated rows stay. Null roles and texts are empty.
    """
    columns = (F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    dealt = turns.select(*columns).repartitionByRange("conv_id", "turn", "role")
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_format, _SCHEMA)


def turns_of(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of each turn, as they were before formatting."""
    out = []
    for turn in formatted.split(CLOSE.encode())[:-1]:
        head, _, text = turn.partition(b"\n")
        out.append((unescaped(head[len(OPEN) : -1]), unescaped(text)))
    return out


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row():
        return conv_id, n_turns, said.hexdigest(), loss_chars, lost.hexdigest(), chars

    conv_id, begun = None, False
    for frame in frames:
        done = []
        for own, text, loss in zip(frame["conv_id"].astype("Int64"), frame["formatted"], frame["loss"], strict=True):
            own = None if pd.isna(own) else int(own)
            if not begun or own != conv_id:
                if begun:
                    done.append(row())
                conv_id, begun, n_turns, loss_chars, chars = own, True, 0, 0, 0
                said, lost = hashlib.sha256(), hashlib.sha256()
            data = text.encode()
            for role, content in turns_of(data):
                said.update(role + b"\n" + content + b"\n")
                n_turns += 1
            for span in loss:
                content = unescaped(data[span["start"] : span["end"]])
                lost.update(content)
                loss_chars += len(content.decode())
            chars += len(text)
        yield pd.DataFrame(done, columns=_DIGESTS).astype({"conv_id": "Int64"})
    if begun:
        yield pd.DataFrame([row()], columns=_DIGESTS).astype({"conv_id": "Int64"})


_DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest each, to compare an export with its source.

    ``turns_sha256`` covers role and text of every turn, each with a line break
    behind it; ``loss_sha256`` and ``loss_chars`` the text under the loss mask,
    without escapes. A conversation streams through one task, row by row.
    """
    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return dealt.select("conv_id", "formatted", "loss").mapInPandas(_digest, schema)
