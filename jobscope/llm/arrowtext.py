"""Words and bytes of whole Arrow text columns as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z count as a to z. Work goes through the
column's bytes in blocks, so memory stays near the size of the column.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = mixed(LOWER.astype(np.uint64) + np.uint64(1))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd factor modulo 2**64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        both = []
        for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = both[0], both[1]
    return _powers


def in_slices(work: Callable[[pa.Array], pa.Array], column: pa.Array, most_bytes: int = 1 << 21) -> pa.Array:
    """What ``work`` makes of a text column, given to it in parts of about ``most_bytes``.

    Memory then stays near that of one part, however long the column is.
    """
    parts = [work(part) for part in slices(column, most_bytes)]
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(parts)


def slices(column: pa.Array, most_bytes: int) -> list[pa.Array]:
    """A text column in parts of about ``most_bytes``; at least one, and whole texts only."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(), dtype=np.int64)
    cuts = np.unique(np.searchsorted(upto, np.arange(most_bytes, upto[-1] if len(upto) else 0, most_bytes)) + 1)
    return [column.slice(a, b - a) for a, b in pairwise([0, *cuts[cuts < len(column)].tolist(), len(column)])]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts, plus the end.

    Null counts as empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    n = len(column)
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    starts = np.frombuffer(starts, np.int64)[column.offset : column.offset + n + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _blocks(data: np.ndarray, starts: np.ndarray):
    """Cut the bytes into blocks that end at a white space or at a row's end."""
    a, n = 0, len(data)
    while a < n:
        b = min(a + BLOCK, n)
        row_end = int(starts[np.searchsorted(starts, b)]) if b < n else n
        while b < row_end:
            found = np.flatnonzero(SPACE[data[b : min(b + 4096, row_end)]])
            if len(found):
                b += int(found[0])
                break
            b = min(b + 4096, row_end)
        yield a, b
        a = b


def _word_edges(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in one block; a word never crosses a row's start."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[row_starts] = inside[row_starts]
    before = row_starts[row_starts > 0] - 1
    last[before] = inside[before]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each row's words start, plus the end."""
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _blocks(data, starts):
        block = data[a:b]
        rows = starts[np.searchsorted(starts, a) : np.searchsorted(starts, b)] - a
        begin, end = _word_edges(block, rows)
        powers, inverse = _powers_up_to(max(len(block), BLOCK))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * powers[: len(block)], dtype=np.uint64, out=sums[1:])
        hashes.append(mixed((sums[end] - sums[begin]) * inverse[begin]))
        firsts.append(begin + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), starts)


def spaced_words(data: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row as `` word word ...`` in lower case with one ``end`` byte behind it.

    Returns the new bytes and where each row starts in them, plus the end.
    """
    parts, n_rows = [], len(starts) - 1
    sizes = np.zeros(n_rows + 1, np.int64)
    for a, b in _blocks(data, starts):
        block = data[a:b]
        low, high = np.searchsorted(starts, a), np.searchsorted(starts, b)
        begin, _ = _word_edges(block, starts[low:high] - a)
        inside = ~SPACE[block]
        taken = inside.astype(np.int64)
        taken[begin] += 1
        upto = np.concatenate([[0], np.cumsum(taken)])
        out = np.full(upto[-1], 32, np.uint8)
        out[upto[1:][inside] - 1] = LOWER[block[inside]]
        parts.append(out)
        # Rows that begin or go on in this block get their share of its bytes.
        row = np.arange(max(low - 1, 0), high)
        edge = np.clip(starts[np.append(row, high)] - a, 0, b - a)
        edge[-1] = b - a
        sizes[row] += upto[edge[1:]] - upto[edge[:-1]]
    new = np.concatenate([[0], np.cumsum(sizes[:n_rows] + 1)])
    out = np.full(new[-1], end, np.uint8)
    body = np.ones(new[-1], bool)
    body[new[1:] - 1] = False
    out[body] = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    return out, new
