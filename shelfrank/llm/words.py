"""Splitting and hashing words of whole Arrow text columns with numpy.

Words are found on the UTF-8 bytes, whose separators are all ASCII, so no
Python string is made per word. A word's 64-bit hash depends on its bytes
alone and is the same in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes (a longer one by itself).
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Bytes of words that ASCII white space separates.
SPACED = ~np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Bytes of words of digits, lower-case letters and everything beyond ASCII.
PLAIN = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Maps A-Z to a-z and keeps all other bytes.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_powers: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES), base, _U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=_U)
    return _powers[0][:n], _powers[1]


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` holds the texts' bytes; word i is ``data[start[i]:end[i]]``, and
    text j has the words ``first[j]`` to ``first[j + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    rows: slice

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        power, inverse = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, _U)
        np.cumsum((self.data.astype(_U) + _U(1)) * power[:-1], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null as empty) and the texts' offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, wide, len(column) + 1, column.offset * wide().itemsize)
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, letters: np.ndarray = SPACED,
                lower: bool = False) -> Iterator[Words]:
    """The words of every whole text, in runs of texts of bounded size."""
    data, offsets = text_bytes(column)
    n, at = len(offsets) - 1, 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        part = data[offsets[at]:offsets[to]]
        if lower:
            part = LOWER[part]
        bounds = offsets[at:to + 1] - offsets[at]
        inside = letters[part]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(part))]
        before[edges], after[edges - 1] = False, False
        start = np.flatnonzero(inside & ~before)
        end = np.flatnonzero(inside & ~after) + 1
        yield Words(part, start, end, np.searchsorted(start, bounds), slice(at, to))
        at = to


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values along the first axis;
    windows may span texts."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros((n, *hashes.shape[1:]), _U)
    weight = 1
    for i in range(size):
        weight = weight * 0xD1342543DE82EF95 % (1 << 64) | 1
        total += hashes[i:i + n] * _U(weight)
    return mix(total)


def window_starts(words: Words, size: int) -> np.ndarray:
    """The word positions at which a window of one text starts."""
    keep = np.ones(len(words.start), bool)
    for i in range(1, size):
        last = words.first[1:] - i
        keep[last[last >= words.first[:-1]]] = False
    return np.flatnonzero(keep)
