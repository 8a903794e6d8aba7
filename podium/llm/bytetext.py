"""Words, lines and their hashes for many texts at once, as numpy arrays over UTF-8 bytes.

An Arrow column of strings is one run of bytes with an offset per text. Everything here works on
that run, so a batch of texts takes a few passes over its bytes and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled together up to this many bytes, which bounds the memory of a task; a longer text goes alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that end at white space.
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, letters and everything outside ASCII.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: First bytes of code points.
CODE_POINT = ~byte_table((0x80, 0xBF))


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(0, (1 << 64) - 1, 256, dtype=np.uint64)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: np.uint64) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(_BASE_INVERSE)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` or more of the hash base, and of its inverse, modulo 2**64."""
    return _powers(1 << max(21, int(size).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sums:
    """Hashes of any stretches of a sequence of values, from one running sum."""

    def __init__(self, values: np.ndarray):
        self._up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._up[: len(values)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the values from each start up to its end."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def runs(self, length: int) -> np.ndarray:
        """A hash for every stretch of ``length`` values, by its start."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n else np.zeros(0, np.uint64)


@dataclass
class Texts:
    """Texts as one run of bytes; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the longest stretches of true bytes in each text, and the index of each text's first."""
        before = np.zeros(len(self.data) + 1, bool)
        before[1:] = inside
        before[self.offsets] = False
        after = np.zeros(len(self.data) + 1, bool)
        after[:-1] = inside
        after[self.offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines between line breaks, and the index of each text's first; every text has one."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        text = np.concatenate([np.arange(len(self)), np.searchsorted(self.offsets, breaks, "right") - 1])
        by_start = np.lexsort((starts, text))
        by_end = np.lexsort((ends, np.concatenate([text[len(self) :], text[: len(self)]])))
        return starts[by_start], ends[by_end], np.searchsorted(text[by_start], np.arange(len(self) + 1))

    def sums(self, lower: bool = False) -> Sums:
        """Running sums for hashes of stretches of bytes; with ``lower``, A-Z hash like a-z."""
        return Sums(_VALUES[lower][self.data])

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string or binary column; null is an empty text."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    run = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    return Texts(run, at - at[0])


def slices(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """``texts`` in groups of up to ``limit`` bytes, each with the number of its first text."""
    row = 0
    while row < len(texts):
        start = texts.offsets[row]
        end = max(row + 1, int(np.searchsorted(texts.offsets, start + limit, "right")) - 1)
        yield row, Texts(texts.data[start : texts.offsets[end]], texts.offsets[row : end + 1] - start)
        row = end
