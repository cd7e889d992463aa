"""Vectorised text work on Arrow string columns, without Python strings.

A batch of documents is handled as one byte array plus document offsets, cut into pieces
of bounded size so that temporary arrays stay small whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: A piece holds about this many bytes of text, or one document if that is longer.
PIECE_BYTES = 1 << 20

_SEED = np.random.default_rng(20240229)
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Piece(NamedTuple):
    """Consecutive documents of a batch: ``data[offsets[i]:offsets[i + 1]]`` is document ``i``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces; null texts count as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield Piece(start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end
    pa.default_memory_pool().release_unused()  # worker processes outlive their tasks


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes of the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


class Words(NamedTuple):
    """Word spans of a piece; words ``bounds[i]:bounds[i + 1]`` belong to document ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(piece: Piece, breaks: np.ndarray) -> Words:
    """Longest runs of bytes outside ``breaks``, never across two documents."""
    inside = ~breaks[piece.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = piece.offsets[(piece.offsets > 0) & (piece.offsets < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, piece.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class SpanHashes:
    """64-bit hashes of spans of one piece, equal for spans that differ in A-Z case only."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))
