"""Byte-level byte-pair encoding of whole texts, and its inverse.

A text is first cut by the usual pattern for such vocabularies: contractions,
letters, digits and other signs, each with at most one space before them, and
white space. Each piece starts as single bytes, and the adjacent pair of lowest rank
is merged, the leftmost first, until no pair has a rank.

Pieces of similar length form the rows of a padded matrix, and every step merges
one pair in each row. A worker remembers the pieces it has seen, so that most of a
text costs one table lookup a piece.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.llm import runs

_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_VALUES = np.arange(1, 257, dtype=np.uint64)
# No pair: above every rank.
_NONE = np.int32(2**31 - 1)
# Cells of a matrix that is merged at a time.
_CELLS = 1 << 18


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, by the Unicode version of the ``tiktoken`` library,
    so that pieces are the same as there. A pattern that leaves text out gives the
    bytes of what it matches."""
    table = np.full(0x110000, _SIGN, np.uint8)
    single = {bytes([b]): b for b in range(256)}
    for pattern, kind in ((r"\p{L}", _LETTER), (r"\p{N}", _DIGIT), (r"\s", _SPACE)):
        library = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        for first in (*range(0, 0xD800, 0x800), *range(0xE000, 0x110000, 0x800)):
            found = bytes(library.encode_ordinary("".join(map(chr, range(first, first + 0x800)))))
            table[np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)] = kind
    return table


def piece_starts(block: runs.Block) -> np.ndarray:
    """Where each piece of a block of texts begins, in bytes. They are the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    in every text."""
    if not len(block.data):
        return np.zeros(0, np.int64)
    chars = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((block.data & 0xC0) != 0x80)
    # Three more places, so that what follows a character can be looked at without a check.
    kind = np.full(len(chars) + 3, 255, np.uint8)
    kind[:-3] = _classes()[chars]
    code = np.zeros(len(chars) + 3, np.uint32)
    code[:-3] = chars
    first = np.zeros(len(chars) + 3, bool)
    first[np.searchsorted(at, block.offsets[:-1][block.lengths() > 0])] = True
    first[len(chars)] = True

    begins = first.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    changes = begins.copy()
    # The last white space before a word is apart from the white space before it, and a plain space joins the word.
    last = np.flatnonzero((kind[:-1] == _SPACE) & changes[1:] & ~first[1:])
    begins[last] = True
    begins[last[code[last] == 32] + 1] = False
    # Contractions: an apostrophe that is a piece of its own takes the letters after it.
    mark = np.flatnonzero((code[:-3] == 39) & begins[:-3] & changes[:-3] & (kind[1:-2] == _LETTER) & ~first[1:-2])
    one, two = code[mark + 1], code[mark + 2]
    inside = (kind[mark + 2] == _LETTER) & ~first[mark + 2]
    short = np.isin(one, np.frombuffer("stmd".encode("utf-32-le"), np.uint32))
    long = inside & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
    begins[mark[short | long] + 1] = False
    begins[mark[short] + 2] = True
    begins[mark[long] + 3] = True
    return at[np.flatnonzero(begins[:len(chars)])]


class Vocabulary:
    """Tokens with their ranks, which are also their ids, from a file of lines with
    a token in base64 and its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.single = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        size = max(tokens.values()) + 1
        words = [b""] * size
        pairs = {}
        for token, rank in tokens.items():
            words[rank] = token
            for cut in range(1, len(token)):
                left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = rank
        self.size = size
        self.data = np.frombuffer(b"".join(words), np.uint8)
        self.length = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self._build(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32))
        self.pairs = pairs

    def _build(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """A hash table with room for four times the pairs. A taken place sends
        a pair to the next one; ``probes`` is the longest such way."""
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        n = 1 << (64 - int(self.shift))
        self.keys, self.ranks, self.probes = np.full(n, -1, np.int64), np.full(n, _NONE, np.int32), 0
        while len(keys):
            slot = (self._slot(keys) + self.probes) % n
            free = np.flatnonzero(self.keys[slot] < 0)
            self.keys[slot[free]], self.ranks[slot[free]] = keys[free], ranks[free]
            left = self.keys[slot] != keys
            keys, ranks, self.probes = keys[left], ranks[left], self.probes + 1

    @staticmethod
    def _mixed(keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (self._mixed(keys) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; padding (-1) has none."""
        keys = left.astype(np.int64) * self.size + right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ranks[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            place = (slot[open_] + step) % len(self.keys)
            found = self.keys[place] == keys[open_]
            out[open_[found]] = self.ranks[place[found]]
            open_ = open_[~found & (self.keys[place] >= 0)]
        out[(left < 0) | (right < 0)] = _NONE
        return out

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge the rows of a matrix of ids, padded with -1, as far as they go."""
        ids = ids.copy()
        rows, width = ids.shape
        if width < 2:
            return ids
        # Rows that still have a pair; finished ones leave the work matrix.
        live = np.arange(rows)
        work = ids
        ranks = self.rank(work[:, :-1].ravel(), work[:, 1:].ravel()).reshape(rows, width - 1)
        while True:
            spot = ranks.argmin(1)
            best = ranks[np.arange(len(live)), spot]
            going = best < _NONE
            if not going.all():
                ids[live[~going], :work.shape[1]] = work[~going]
                ids[live[~going], work.shape[1]:] = -1
                live, work, ranks, spot, best = live[going], work[going], ranks[going], spot[going], best[going]
            if not len(live):
                return ids
            n, width = work.shape
            # Close the gap that the right half of the pair leaves; rows get one place shorter.
            own, column = np.arange(n), np.arange(width - 1)
            take = column + (column > spot[:, None])
            work = np.take_along_axis(work, take, 1)
            work[own, spot] = best
            if width == 2:
                ranks = np.full((n, 1), _NONE, np.int32)
                continue
            ranks = np.take_along_axis(ranks, take[:, :-1], 1)
            left, right = np.maximum(spot - 1, 0), np.minimum(spot + 1, width - 2)
            before = np.where(spot > 0, self.rank(work[own, left], work[own, spot]), _NONE)
            after = np.where(spot < width - 2, self.rank(work[own, spot], work[own, right]), _NONE)
            some = spot > 0
            ranks[own[some], spot[some] - 1] = before[some]
            some = spot < width - 2
            ranks[own[some], spot[some]] = after[some]

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long piece, with its pairs in a heap, so that
        the time grows with the length and not with its square."""
        size, pairs, end = self.size, self.pairs, len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(pairs[k], i, k) for i in range(end - 1) if (k := ids[i] * size + ids[i + 1]) in pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, key = heapq.heappop(heap)
            j = after[i]
            # A pair whose halves were merged since no longer counts.
            if ids[i] < 0 or j >= end or ids[i] * size + ids[j] != key:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end and (k := ids[left] * size + ids[after[left]]) in pairs:
                    heapq.heappush(heap, (pairs[k], left, k))
        return [x for x in ids if x >= 0]

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                      longest_row: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece of bytes, and all their ids in a row."""
        counts = np.zeros(len(starts), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        # Rows of a matrix differ in length by a quarter at most.
        bucket = np.ceil(np.log(np.maximum(lengths, 1)) / np.log(1.25)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            width = int(lengths[order[a:b]].max())
            if width > longest_row:
                for i in order[a:b]:
                    raw = self.single[data[starts[i]:starts[i] + lengths[i]]]
                    ids = np.array(self.merge_long(raw.tolist()), np.int32)
                    counts[i] = len(ids)
                    found.append((np.array([i]), ids))
                continue
            step = max(1, _CELLS // width)
            for c in range(a, b, step):
                own = order[c:min(b, c + step)]
                place = np.arange(width)
                inside = place < lengths[own, None]
                matrix = np.where(inside, self.single[data[np.minimum(starts[own, None] + place, len(data) - 1)]], -1)
                matrix = self.merge_rows(matrix.astype(np.int32))
                counts[own] = (matrix >= 0).sum(1)
                found.append((own, matrix[matrix >= 0]))
        out = np.empty(int(counts.sum()), np.int32)
        begin = np.cumsum(counts) - counts
        for own, ids in found:
            out[_spread(begin[own], counts[own])] = ids
        return counts, out

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for."""
        return self.data[_spread(self.start[ids], self.length[ids])]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, read once by each worker."""
    return Vocabulary(path)


class PieceMemory:
    """Ids of the pieces seen so far, found by a 64-bit hash in a sorted table.
    With ``room`` ids used up it starts afresh, so its size is bounded."""

    def __init__(self, words: Vocabulary, room: int = 8_000_000):
        self.words, self.room = words, room
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, block: runs.Block) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text of a block, and all ids in a row."""
        starts = piece_starts(block)
        if not len(starts):
            return np.zeros(block.rows, np.int64), np.zeros(0, np.int32)
        hashed = runs.hash_runs(block.data, starts, _VALUES)
        keys, first, which = np.unique(hashed, return_index=True, return_inverse=True)
        if len(self.ids) > self.room:
            self.clear()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        known[place < len(self.keys)] = self.keys[place[place < len(self.keys)]] == keys[place < len(self.keys)]
        new = np.flatnonzero(~known)
        if len(new):
            ends = np.append(starts[1:], len(block.data))
            own = first[new]
            counts, ids = self.words.encode_pieces(block.data, starts[own], ends[own] - starts[own])
            self.start = np.insert(self.start, place[new], np.cumsum(counts) - counts + len(self.ids))
            self.count = np.insert(self.count, place[new], counts)
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.ids = np.concatenate((self.ids, ids))
            place = np.searchsorted(self.keys, keys)
        counts = self.count[place][which]
        ids = self.ids[_spread(self.start[place][which], counts)]
        before = np.concatenate(([0], np.cumsum(counts)))
        return np.diff(before[np.searchsorted(starts, block.offsets)]), ids


def _lists(counts: list[np.ndarray], values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow column of lists or byte strings from their sizes and contents."""
    sizes = np.concatenate([np.zeros(1, np.int64), *counts])
    flat = np.concatenate(values) if values else np.zeros(0, np.uint8)
    offsets = pa.py_buffer(np.cumsum(sizes).astype(np.int32))
    if pa.types.is_binary(kind):
        return pa.Array.from_buffers(kind, len(sizes) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(flat))])
    return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), pa.array(flat, kind.value_type))


def _small(batch: pa.RecordBatch, column: pa.Array, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``column`` takes about ``most`` bytes; one value may take more."""
    sizes = np.cumsum(np.asarray(column.fill_null(0), np.int64))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def _decoded(words: Vocabulary, column: pa.Array) -> pa.Array:
    """The bytes of each list of ids; null gives none."""
    counts = np.asarray(pa.compute.list_value_length(column).fill_null(0), np.int64)
    tokens = np.asarray(column.flatten())
    before = np.concatenate(([0], np.cumsum(words.length[tokens])))
    ends = np.cumsum(counts)
    return _lists([before[ends] - before[ends - counts]], [words.decode(tokens)], pa.binary())


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in place of the text.

    ``ranks`` is the path of the vocabulary on every machine. No token is added, and
    the text of special tokens is ordinary text. A null or empty text has
    no ids. Other columns are kept; one named like a result is replaced. A name for
    ``decoded`` adds the bytes that the ids stand for, for a check of the round trip
    without another pass.
    """
    kept = [c for c in docs.columns if c not in (text, ids, decoded)]
    added = [F.array(F.lit(0)).alias(ids), *([F.lit(b"").alias(decoded)] if decoded else [])]
    schema = docs.select(*kept, *added).schema

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        memory = PieceMemory(words)
        for whole in batches:
            for batch in _small(whole, pa.compute.binary_length(whole.column(whole.num_columns - 1))):
                counts, found = [], []
                for block in runs.blocks(batch.column(batch.num_columns - 1), 1 << 20):
                    sizes, tokens = memory.encode(block)
                    counts.append(sizes)
                    found.append(tokens)
                columns = [*batch.columns[:-1], _lists(counts, found, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*columns, _decoded(words, columns[-1])] if decoded else columns, schema.names)

    return docs.select(*kept, F.col(text)).mapInArrow(encoded, schema)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's token ids stand for in column
    ``decoded``. Null ids give no bytes; an id outside the vocabulary is an error."""
    kept = [c for c in encoded.columns if c not in (ids, decoded)]
    schema = encoded.select(*kept, ids, F.lit(b"").alias(decoded)).schema

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for whole in batches:
            for batch in _small(whole, pa.compute.list_value_length(whole.column(whole.num_columns - 1))):
                text = _decoded(words, batch.column(batch.num_columns - 1))
                yield pa.RecordBatch.from_arrays([*batch.columns, text], schema.names)

    return encoded.select(*kept, ids).mapInArrow(restored, schema)
