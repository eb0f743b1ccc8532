"""Vectorised work on the bytes of whole Arrow text columns.

A *run* is a maximal stretch of bytes of one class, such as a word. The
functions here find and hash all runs of many texts with a few numpy passes,
so a task never loops over words in Python. Texts are handled in blocks of
bounded size; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, computed once a worker."""

    up: np.ndarray = np.empty(0, np.uint64)
    down: np.ndarray = np.empty(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def lower_values() -> np.ndarray:
    """Hash value of each byte, the same for A-Z as for a-z."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


WORD = ~byte_class(ASCII_SPACE)


@dataclass
class Block:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch: their bytes
    and where each text begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def blocks(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts of about ``max_bytes``
    (one text alone may be longer). Null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    where = np.frombuffer(offsets, kind, n + 1, texts.offset * kind().itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(where, where[first] + max_bytes, "right")) - 1)
        last = min(last, n)
        yield Block(first, raw[where[first]:where[last]], where[first:last + 1] - where[first])
        first = last


def find_runs(block: Block, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``member`` bytes, and the index of each
    text's first run (one more entry than texts)."""
    inside = np.zeros(len(block.data) + 1, bool)
    inside[:-1] = member[block.data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = block.offsets[:-1][block.offsets[:-1] < len(block.data)]
    begins[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    edges = block.offsets[1:][block.offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from each start to the next one. Bytes of
    value 0 in ``values`` do not count, so separators after a run are left out."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _SLICE, "right")) - 1)
        end = starts[j] if j < len(starts) else len(data)
        up, down = _Powers.upto(max(_SLICE, int(end - starts[i])))
        own = starts[i:j] - starts[i]
        sums = np.add.reduceat(values[data[starts[i]:end]] * up[:end - starts[i]], own)
        out[i:j] = sums * down[own]
        i = j
    return mix(out)


def word_values(values: np.ndarray, member: np.ndarray) -> np.ndarray:
    return np.where(member, values, np.uint64(0))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all sequences of ``size`` words; fewer words count as one
    sequence, and no words give none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        out = mix(out * np.uint64(_BASE) + words[k:k + n])
    return out


def word_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct word shingles of each text, A-Z lower-cased."""
    values = word_values(lower_values(), WORD)
    for block in blocks(texts, 1 << 20):
        starts, _, first = find_runs(block, WORD)
        words = hash_runs(block.data, starts, values)
        for a, b in zip(first[:-1], first[1:]):
            found = np.sort(shingles(words[a:b], size))
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            yield found
