"""Whole text columns as byte arrays: words and lines hashed without a Python object each.

Spark hands Arrow batches to the tasks; the functions here read their buffers directly.
Memory follows the block size, not the batch size: `row_blocks` cuts a batch into runs of
rows, and `segments` works through a long row piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 18

_rng = np.random.default_rng(20)
_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A") : ord("Z") + 1] += 32


class Block(NamedTuple):
    """Rows first to last (exclusive) of a batch; row i holds data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Segments(NamedTuple):
    """Maximal runs of bytes without a separator; bounds[i]:bounds[i + 1] are those of row i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def row_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Runs of rows of at most `limit` bytes, or one longer row; null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, index, data = column.buffers()
    offsets = np.frombuffer(index, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the others; one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = (_powers(_BASE, 2 * PIECE_BYTES), _powers(_BASE_INVERSE, 2 * PIECE_BYTES))


def segments(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE, fold: np.ndarray = AS_IS) -> Segments:
    """Hashes every segment of every row by its bytes (mapped by `fold`); equal segments have equal hashes."""
    parts, at, size = [], 0, len(data)
    while at < size:
        end = min(size, at + PIECE_BYTES)
        if end < size:  # cut where a row begins or behind a separator
            row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            gaps = np.flatnonzero(separator[data[max(at, row) : end]])
            end = max(row, max(at, row) + int(gaps[-1]) + 1 if len(gaps) else at)
            if end <= at:  # one segment longer than a piece
                stop = int(offsets[np.searchsorted(offsets, at, "right")])
                gaps = np.flatnonzero(separator[data[at:stop]])
                end = at + int(gaps[0]) + 1 if len(gaps) else stop
        parts.append(_piece(data[at:end], at, offsets, separator, fold))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Segments(hashes, starts, ends, np.searchsorted(starts, offsets))


def _piece(data: np.ndarray, at: int, offsets: np.ndarray, separator: np.ndarray, fold: np.ndarray) -> tuple:
    inside = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    rows = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(data), "left")] - at
    begins[rows] = inside[rows]
    ends[rows - 1] = inside[rows - 1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    up, down = _POWERS if len(data) <= len(_POWERS[0]) else (_powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data)))
    values = np.where(separator, np.uint64(0), _VALUE[fold])[data] * up[: len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), starts + at, np.flatnonzero(ends) + 1 + at


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on; the last n - 1 positions have none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    return mix(total)


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """The row number of every segment."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes the spans that begin at `starts` and together make up the data."""
    parts, first = [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PIECE_BYTES, "right")) - 1)
        at, end = int(starts[first]), int(starts[last]) if last < len(starts) else len(data)
        if end - at > len(_POWERS[0]):
            last, end = first + 1, int(starts[first + 1]) if first + 1 < len(starts) else len(data)
        up, down = _POWERS if end - at <= len(_POWERS[0]) else (_powers(_BASE, end - at), _powers(_BASE_INVERSE, end - at))
        own = starts[first:last] - at
        parts.append(mix(np.add.reduceat(_VALUE[data[at:end]] * up[: end - at], own) * down[own]))
        first = last
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
