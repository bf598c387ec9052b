"""Simple-8b: integers packed into 64-bit words, as many to a word as its widest value allows.

The top four bits of a word select how many values it holds and how wide they are. Values are packed in
blocks of BLOCK; the word where each block begins is kept, so blocks are coded and decoded side by side. A value of
2^32 or more takes two words: an escape word with its upper half, then a word with its lower half.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# Values per word and bits per value, by selector; selector 0 is the escape.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
_LOW = np.uint64(0xFFFFFFFF)
_TOP = np.uint64(60)


def _widest(width: np.ndarray) -> np.ndarray:
    """For each column, the selector that packs most values from there on. Columns past the end count as zeros."""
    best = np.full(width.shape, len(COUNTS) - 1, np.uint8)
    spans, span = {1: width}, 1
    while span * 2 <= COUNTS.max():
        nxt = spans[span].copy()
        nxt[:, :-span] = np.maximum(nxt[:, :-span], spans[span][:, span:])
        spans[span * 2], span = nxt, span * 2
    for selector in range(len(COUNTS) - 2, 0, -1):
        n = int(COUNTS[selector])
        half = 1 << (n.bit_length() - 1)
        most = spans[half].copy()
        if n > half:
            most[:, : half - n] = np.maximum(most[:, : half - n], spans[half][:, n - half :])
        best[most <= BITS[selector]] = selector
    return best


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed words, and for each block of BLOCK values the index of its first word."""
    values = values.astype(np.uint64)
    blocks = -(-len(values) // BLOCK)
    grid = np.zeros((blocks, BLOCK + int(COUNTS.max())), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(values)] = values
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    large = grid > _LOW
    width = np.frexp((grid & _LOW).astype(np.float64))[1].astype(np.uint8)
    width[large] = 60
    best = _widest(width[:, :BLOCK])
    ends = np.full(blocks, BLOCK)
    if blocks:
        ends[-1] = len(values) - (blocks - 1) * BLOCK
    at, rows, starts = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):
        selector = best[rows, at]
        starts.append((rows, at, selector))
        at = at + COUNTS[selector]
        on = at < ends[rows]
        rows, at = rows[on], at[on]
    row, column, selector = (np.concatenate(x) if starts else np.zeros(0, np.int64) for x in (zip(*starts) if starts else ((), (), ())))
    order = np.lexsort((column, row))
    row, column, selector = row[order], column[order], selector[order]
    words = selector.astype(np.uint64) << _TOP
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        for k in range(int(COUNTS[s]) if BITS[s] else 0):
            words[mine] |= (grid[row[mine], column[mine] + k] & _LOW) << (BITS[s] * np.uint64(k))
    escaped = np.flatnonzero(large[row, column])
    words = np.insert(words, escaped, grid[row[escaped], column[escaped]] >> np.uint64(32))
    row = np.insert(row, escaped, row[escaped])
    return words, np.searchsorted(row, np.arange(blocks))


def decode(words: np.ndarray, block_starts: np.ndarray, n: int) -> np.ndarray:
    """The first n values, as encode() got them."""
    out = np.zeros(n, np.uint64)
    selector = (words >> _TOP).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    block = np.searchsorted(block_starts, np.arange(len(words)), "right") - 1
    place = before - before[block_starts][block] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    for s in np.unique(selector):
        mine, mask = np.flatnonzero(selector == s), (np.uint64(1) << BITS[s]) - np.uint64(1)
        for k in range(int(COUNTS[s]) if BITS[s] else 0):
            inside = mine[place[mine] + k < end[mine]]
            out[place[inside] + k] = (words[inside] >> (BITS[s] * np.uint64(k))) & mask
    escapes = np.flatnonzero(selector == 0)
    out[place[escapes]] |= (words[escapes] & _LOW) << np.uint64(32)
    return out
