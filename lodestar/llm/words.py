"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a run of bytes other than space and the controls tab to carriage
return. Everything here works on whole texts; ``slices`` keeps the temporary
arrays small by handing out a few megabytes of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and where each begins (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.zeros(1, np.int64)
    if len(column):
        at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``most`` bytes of ``column`` each, or one longer text."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths.astype(np.int64)) - lengths) // most
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    blank = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= blank[:-1]
    after = edge[1:].copy()
    after[:-1] |= blank[1:]
    starts = np.flatnonzero(~blank & before)
    ends = np.flatnonzero(~blank & after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of every word; ``lower`` treats A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = data[place + np.repeat(starts, lengths)]
    if lower:
        letters = _LOWER[letters]
    powers = np.full(lengths.max(), _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers[place], first)
    return mixed(sums + lengths.astype(np.uint64) * _MIX[0])


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, its distinct ``size``-word shingles as sorted 64-bit hashes.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives an empty set.
    """
    data, offsets = text_buffers(column)
    starts, ends, owner = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    counts = np.bincount(owner, minlength=len(column)) if len(owner) else np.zeros(len(column), np.int64)
    begins = np.cumsum(counts) - counts
    rolled = words.copy()
    weights = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, _MIX[1], np.uint64)])
    for k in range(1, size):
        rolled[: max(len(words) - k, 0)] += words[k:] * weights[k]
    rolled = mixed(rolled)
    out = []
    for begin, count in zip(begins.tolist(), counts.tolist(), strict=True):
        if count >= size:
            out.append(np.unique(rolled[begin : begin + count - size + 1]))
        elif count:
            out.append(mixed((words[begin : begin + count] * weights[:count]).sum(dtype=np.uint64, keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
