"""Words of Arrow text columns as NumPy arrays.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes that are
not ASCII white space (space and ``\\x09``-``\\x0D``), so no character is ever
cut.  Words are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the temporary arrays whatever a text's length.
BLOCK = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U(31))
    x = x * _U(0x7FB5D329728EA185)
    x = x ^ (x >> _U(27))
    x = x * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, computed once per process."""

    up: np.ndarray | None = None
    down: np.ndarray | None = None

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if cls.up is None or len(cls.up) < n:
            size = max(n, BLOCK + 1)
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving 64-bit hashes of byte ranges ``data[start:end]``."""
    up, down = _Powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start] + (end - start).astype(_U))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``data[start:end]``."""
    return span_hasher(data)(start, end)


class Words(NamedTuple):
    """Words of several texts in order: byte ranges in ``data``, hashes, and per text the index of its first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; ``lower`` lower-cases A-Z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    # A word starts where no word byte of the same text stands before it.
    before = np.ones(len(data) + 1, bool)
    before[1:] = space
    before[bounds] = True
    start = np.flatnonzero(~space & before[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = space
    after[bounds] = True
    end = np.flatnonzero(~space & after[1:]) + 1
    hashes = np.empty(len(start), _U)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        a = start[i]
        hashes[i:j] = span_hashes(data[a : end[j - 1]], start[i:j] - a, end[i:j] - a)
        i = j
    return Words(data, start, end, hashes, np.searchsorted(start, bounds))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``size`` words inside one text."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    total = np.zeros(n, _U)
    for j in range(size):
        total *= _U(0xC2B2AE3D27D4EB4F)
        total += w.hash[j : j + n]
    inside = w.owner[:n] == w.owner[size - 1 :]
    at = np.flatnonzero(inside)
    return at, mix(total[at])


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 2 << 20, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and ``most`` text bytes; a longer text comes alone."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
            j = min(j, i + rows)
            yield batch.slice(i, j - i)
            i = j
        # Arrow keeps freed memory for itself, and Spark keeps its workers.
        pa.default_memory_pool().release_unused()
