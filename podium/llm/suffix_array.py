"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np

_BITS = 21
_MASK = (1 << _BITS) - 1


def _ordered(first: np.ndarray, second: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``at`` sorted by the pair of ranks, and where a new pair begins."""
    if n <= _MASK:  # rank, rank and place fit in one number, which sorts many times faster
        packed = np.sort(first << 2 * _BITS | second << _BITS | at)
        at, pair = packed & _MASK, packed >> _BITS
        return at, np.append(True, pair[1:] != pair[:-1])
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    return at[order], np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``data`` in their order.

    Larsson-Sadakane refinement: suffixes are grouped by their first 4 bytes, then 8, 16 and so on.
    The rank of a suffix's group and that of the suffix as far behind as the groups are deep give
    the next order, and only groups of two or more suffixes are sorted again.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    value = np.append(data.astype(np.int64) + 1, [0, 0, 0])
    pair = value[:-1] << 9 | value[1:]
    order, new = _ordered(pair[:n], pair[2:], np.arange(n), n)
    active, at, rank, depth = np.arange(n), order, np.empty(n, np.int64), 4
    while True:
        rank[at] = np.maximum.accumulate(np.where(new[active], active, 0))
        single = new & np.append(new[1:], True)
        active = active[~single[active]]
        if not len(active):
            return order
        at = order[active]
        behind = at + depth
        second = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        at, fresh = _ordered(rank[at], second, at, n)
        order[active], new[active] = at, fresh
        depth *= 2


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number, zeros behind the end."""
    out = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        out[:-step] |= out[step:] << np.uint64(8 * step)
    return out


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By start of a suffix: the suffix before it in the order (-1 for the first), and how many bytes both begin with.

    Kasai's rule: if the byte before a suffix equals that before its neighbour, their common prefix
    is one byte shorter than that of the suffix one byte earlier. Only the others are compared.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    length = np.zeros(n, np.int64)
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (data[:-1] == data[before[1:] - 1])
    open_at = np.flatnonzero(~follows & (before >= 0))
    words = _words(data)
    while len(open_at):
        a, b = open_at + length[open_at], before[open_at] + length[open_at]
        inside = np.maximum(a, b) < n
        open_at, a, b = open_at[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3).astype(np.int64)
        length[open_at] += np.minimum(same, n - np.maximum(a, b))
        open_at = open_at[same == 8]
    source = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return before, length[source] - (np.arange(n) - source)
