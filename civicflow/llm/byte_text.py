"""Texts of an Arrow batch as flat UTF-8 byte arrays, for operators that work on whole texts.

Every function takes texts of any length. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Arrays of eight bytes per text byte are built over one block, so this bounds a task's memory.
BLOCK_BYTES = 4 << 20

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LOWER = np.frombuffer(LOWER_ASCII, np.uint8)


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_blocks(
    column: pa.Array, lower: bool = True, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``block_bytes``.

    Row ``first + i`` holds ``bytes[offsets[i]:offsets[i + 1]]``. A longer text is one block.
    ``lower`` turns A-Z into a-z and leaves every other byte alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        part = data[offsets[first] : offsets[last]]
        yield first, (_LOWER[part] if lower else part), offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of every word, and the index of each text's first word.

    ``in_word`` says for each of the 256 byte values whether words hold it. Words never cross texts.
    """
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = in_word[data]
    cuts = np.zeros(len(data) + 1, np.bool_)
    cuts[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts))
    return starts, ends, np.searchsorted(starts, offsets)


class RollingHash:
    """Hashes of substrings of one block by differences of weighted prefix sums, modulo 2**64."""

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self, seed: int = 7):
        self._values = np.random.default_rng(seed).integers(1, 2**64 - 1, 256, np.uint64)
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) <= n:
            size = max(n + 1, min(2 * len(self._powers), BLOCK_BYTES + 1))
            step = np.full(size, self.BASE, np.uint64)
            back = np.full(size, pow(self.BASE, -1, 2**64), np.uint64)
            step[0] = back[0] = 1
            self._powers, self._inverses = np.multiply.accumulate(step), np.multiply.accumulate(back)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[: len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each ``[start, end)``; equal bytes have equal hashes wherever they stand."""
        return mix64((sums[ends] - sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))
