"""Token ids and token counts of whole texts, encoding each distinct piece once.

The tokenizers used here never build a token across certain places in a text:
before white space that follows a word, and between ASCII letters or digits
and common punctuation. Texts are cut there into *units*. The library encodes
each distinct unit once, and a worker keeps the result in a table of fixed
size, so that most of a text costs one table lookup a unit. Units are told
apart by a 64-bit hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.llm import runs

_LETTER = runs.byte_class(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)))
# Punctuation that never shares a token with a letter. The apostrophe (as in
# "don't") and the characters of special tokens ("<|...|>") are not among it.
_MARK = runs.byte_class(b",.!?;:#$%&*()\"")
_SPACE = runs.byte_class(runs.ASCII_SPACE)
_VALUES = np.arange(1, 257, dtype=np.uint64)
_VALUES_NO_SPACE = runs.word_values(_VALUES, runs.WORD)
# UTF-8 of the white space characters outside ASCII.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                          0x205F, 0x3000)]


def _after_wide_space(data: np.ndarray) -> np.ndarray:
    """Positions right after a non-ASCII white space character."""
    found = []
    for lead in {c[0] for c in _WIDE_SPACES}:
        at = np.flatnonzero(data == lead)
        for c in (c for c in _WIDE_SPACES if c[0] == lead):
            own = at[at + len(c) <= len(data)]
            for k in range(1, len(c)):
                own = own[data[own + k] == c[k]]
            found.append(own + len(c))
    return np.concatenate(found)


def unit_starts(block: runs.Block, keep_space: bool) -> np.ndarray:
    """Where each unit begins. With ``keep_space`` white space belongs to the
    unit after it; otherwise to none, and units begin at a word."""
    data = block.data
    space, letter, mark = _SPACE[data], _LETTER[data], _MARK[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    if keep_space:
        begins[1:] |= ~space[:-1] & space[1:]
        after = _after_wide_space(data)
        begins[after[after < len(data)]] = False
    else:
        begins[1:] |= space[:-1] & ~space[1:]
    firsts = block.offsets[:-1][block.lengths() > 0]
    begins[firsts] = True if keep_space else ~space[firsts]
    return np.flatnonzero(begins)


class UnitEncoder:
    """Encodes units through a tokenizer file, remembering up to ``slots``
    units and ``room`` token ids. When ``room`` is used up it starts afresh, so
    memory stays bounded whatever the number of distinct units."""

    def __init__(self, tokenizer: str, keep_space: bool, keep_ids: bool, slots: int = 1 << 22,
                 room: int = 12_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        special = [(t.content, i) for i, t in self.library.get_added_tokens_decoder().items() if t.special]
        self.mark, self.mark_id = special[0] if special else (None, -1)
        self.keep_space, self.keep_ids, self.slots, self.room = keep_space, keep_ids, slots, room
        self.frequent: tuple[np.ndarray, np.ndarray] | None = None
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.length = np.zeros(self.slots, np.int32)
        self.start = np.zeros(self.slots if self.keep_ids else 0, np.int32)
        self.store = np.empty(self.room if self.keep_ids else 0, np.int32)
        self.used = 0
        if self.frequent:
            self._remember(*self.frequent)

    def preload(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        self.frequent = keys, lengths
        self._remember(keys, lengths)

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two places where a unit may be kept."""
        last = np.uint64(self.slots - 1)
        return (keys & last).astype(np.int64), ((keys >> np.uint64(32)) & last).astype(np.int64)

    def _remember(self, keys: np.ndarray, lengths: np.ndarray, starts: np.ndarray | None = None) -> None:
        for choice in (0, 1):
            slot = self._slots(keys)[choice]
            free = np.flatnonzero(self.keys[slot] == 0)
            own = slot[free]
            # Of new units that share a slot the last one stays in all three arrays.
            self.keys[own], self.length[own] = keys[free], lengths[free]
            if starts is not None:
                self.start[own] = starts[free]
            left = self.keys[slot] != keys
            keys, lengths = keys[left], lengths[left]
            starts = starts[left] if starts is not None else None

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each unit, and all their ids in a row.

        Many units go to the library in one call, with a special token between
        them whose id then shows where each ends; units that hold that
        token's text themselves are encoded alone.
        """
        if not units:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        alone = [i for i, u in enumerate(units) if self.mark is None or self.mark in u]
        ids: list[np.ndarray] = []
        if len(alone) < len(units):
            plain = [u if self.mark not in u else "" for u in units]
            groups = [[x for u in plain[i:i + 1000] for x in (u, self.mark)] for i in range(0, len(plain), 1000)]
            # The library's results take far more memory than the ids; few are held at a time.
            found = np.concatenate([
                np.array(e.ids, np.int32) for i in range(0, len(groups), 32)
                for e in self.library.encode_batch_fast(groups[i:i + 32], is_pretokenized=True, add_special_tokens=False)])
            ends = np.flatnonzero(found == self.mark_id)
            counts = np.diff(ends, prepend=-1) - 1
            if not alone:
                return counts.astype(np.int32), found[found != self.mark_id]
            ids = np.split(found, ends + 1)[:-1]
            ids = [x[:-1] for x in ids]
        else:
            ids = [np.zeros(0, np.int32)] * len(units)
        for i in alone:
            ids[i] = np.array(self.library.encode(units[i], add_special_tokens=False).ids, np.int32)
        return np.array([len(x) for x in ids], np.int32), np.concatenate(ids)

    def block(self, block: runs.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Unit starts of a block, tokens of each unit, and the block's ids."""
        starts = unit_starts(block, self.keep_space)
        keys = runs.hash_runs(block.data, starts, _VALUES if self.keep_space else _VALUES_NO_SPACE)
        slot, other = self._slots(keys)
        missing = np.flatnonzero(self.keys[slot] != keys)
        slot[missing] = other[missing]
        missing = missing[self.keys[slot[missing]] != keys[missing]]
        lengths = self.length[slot]
        begins = self.start[slot] if self.keep_ids else None
        extra = np.zeros(0, np.int32)
        if len(missing):
            new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            ends = np.append(starts[1:], len(block.data))
            raw = block.data.tobytes()
            units = [raw[a:b].decode("utf-8", "replace") for a, b in
                     zip(starts[missing[first]].tolist(), ends[missing[first]].tolist())]
            counts, extra = self.encode_units(units)
            lengths[missing] = counts[which]
            if self.keep_ids:
                own = np.cumsum(counts, dtype=np.int64) - counts
                begins = begins.astype(np.int64)
                begins[missing] = own[which] + self.room
        ids = None
        if self.keep_ids:
            total = int(lengths.sum())
            before = np.cumsum(lengths, dtype=np.int64) - lengths
            at = np.repeat(begins - before, lengths) + np.arange(total)
            old = at < self.room
            ids = np.empty(total, np.int32)
            ids[old] = self.store[at[old]]
            ids[~old] = extra[at[~old] - self.room]
        if len(missing):
            self._keep(new, counts, extra)
        return starts, lengths, ids

    def _keep(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        if not self.keep_ids:
            self._remember(keys, counts)
            return
        if self.used + len(ids) > self.room:
            self.clear()
        if len(ids) <= self.room:
            self.store[self.used:self.used + len(ids)] = ids
            self._remember(keys, counts, (np.cumsum(counts) - counts + self.used).astype(np.int32))
            self.used += len(ids)


def frequent_lengths(tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and token counts of the words that the tokenizer's own
    vocabulary holds whole, the commonest words of the text it was made from,
    each also with a capital. The size is bound by the vocabulary."""
    encoder = UnitEncoder(tokenizer, keep_space=False, keep_ids=False)
    suffix = getattr(encoder.library.model, "end_of_word_suffix", None) or ""
    words = {w.removesuffix(suffix) for w in encoder.library.get_vocab() if w.endswith(suffix)}
    words = sorted({v for w in words if w.isascii() and w.isalpha() for v in (w, w.capitalize())})
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    data = np.frombuffer("".join(words).encode(), np.uint8)
    sizes = np.array([len(w) for w in words])
    keys = runs.hash_runs(data, np.cumsum(sizes) - sizes, _VALUES_NO_SPACE)
    return keys, encoder.encode_units(words)[0]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 2048,
                 count: str = "n_tokens", over: str = "over_limit", size: str = "n_bytes") -> DataFrame:
    """``docs`` without its text, with the size of each text in UTF-8 bytes,
    its number of tokens, and whether that is above ``limit``.

    Two tiers answer for a unit of text: a compact table of frequent words,
    broadcast once, and each worker's own table of what it had to encode. No
    word is ever shuffled. A null or empty text has no tokens. Other columns
    are kept; one named like a result column is replaced. For tokenizers that
    drop white space.
    """
    session = docs.sparkSession
    table = session.sparkContext.broadcast(frequent_lengths(tokenizer))
    kept = [c for c in docs.columns if c not in (text, count, over, size)]
    schema = docs.select(*kept, F.lit(0).cast("long").alias(size), F.lit(0).cast("long").alias(count)).schema

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(tokenizer, keep_space=False, keep_ids=False)
        encoder.preload(*table.value)
        for batch in batches:
            tokens, sizes = [], []
            for block in runs.blocks(batch.column(batch.num_columns - 1)):
                starts, lengths, _ = encoder.block(block)
                before = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
                tokens.append(np.diff(before[np.searchsorted(starts, block.offsets)]))
                sizes.append(block.lengths())
            found = [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in (sizes, tokens)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], size, count])

    out = docs.select(*kept, F.col(text)).mapInArrow(counted, schema)
    return out.withColumn(over, F.col(count) > limit)
