"""Hashes of words and of word runs (shingles), computed for a whole column of texts at once.

The functions work on the UTF-8 bytes of an Arrow string column with numpy, so a task hashes
tens of megabytes a second without making a Python object per word. Two equal words have equal
hashes in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEPS = np.random.default_rng(8).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Words of consecutive texts: their hashes and, per text, where its words begin (one more entry than texts)."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, PIECE_BYTES + 1), _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES + 1)


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about PIECE_BYTES.

    Yields first row, row after the last, the run's bytes, and the texts' offsets in them. Null counts as empty.
    """
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the index of its first word. `spaces` tells which bytes separate words."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(spaces[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[offsets] = inside[offsets]
    ends = ~inside
    ends[0] = False
    ends[1:] &= inside[:-1]
    cuts = offsets[offsets > 0]
    ends[cuts] = inside[cuts - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends), np.searchsorted(begin, offsets)


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes from each begin to each end."""
    n = len(data) + 1
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    total = np.zeros(n, np.uint64)
    np.cumsum(_CODES[data] * up[: n - 1], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def hash_words(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> Words:
    """Hash each word of the texts that `offsets` cut out of `data`."""
    begin, end, first = word_spans(data, offsets, spaces)
    return Words(hash_spans(data, begin, end), first)


def shingle(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """Hash every run of `size` words within a text; a text with fewer words has none."""
    n = max(0, len(words.hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += words.hashes[k : k + n] * _STEPS[k]
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(words.offsets[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    return Words(mix(runs[at]), offsets)


def distinct(runs: Words) -> Words:
    """Sort each text's hashes and drop repeats."""
    owner = np.repeat(np.arange(len(runs.offsets) - 1), np.diff(runs.offsets))
    order = np.lexsort((runs.hashes, owner))
    hashes, owner = runs.hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Words(hashes[keep], np.searchsorted(owner[keep], np.arange(len(runs.offsets))))
