"""Hashes of every substring of a text, computed with whole-array arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = np.uint64
BASE = 0x9E3779B97F4A7C15
# Bytes worked on at a time, so that the arrays stay in the processor's cache.
BLOCK = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole word."""
    values = (values ^ (values >> WORD(32))) * WORD(0xFF51AFD7ED558CCD)
    return values ^ (values >> WORD(29))


class Substrings:
    """Hashes of substrings of ``data``, in constant time each; equal strings hash alike wherever they stand."""

    _powers = _inverses = np.ones(1, WORD)

    def __init__(self, data: np.ndarray) -> None:
        if len(self._powers) <= len(data):
            Substrings._powers = _series(BASE, max(2 * BLOCK, len(data) + 1))
            Substrings._inverses = _series(pow(BASE, -1, 1 << 64), max(2 * BLOCK, len(data) + 1))
        self.sums = np.zeros(len(data) + 1, WORD)
        # Bytes count from one, so that zeros at the end change the hash.
        np.cumsum((data + WORD(1)) * self._powers[: len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts])


def _series(factor: int, size: int) -> np.ndarray:
    values = np.full(size, factor & (1 << 64) - 1, WORD)
    values[0] = 1
    return np.multiply.accumulate(values, out=values)


def text_blocks(texts: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, data, ends)`` for runs of whole texts of about ``size`` bytes: the first text's position, all bytes, and where each text ends.

    A longer text makes a block of its own; a NULL text has no bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        first = last
