"""Packing documents into training windows of fixed length."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.llm import runs
from pulsegraph.llm.tokens import UnitEncoder

# Text without a sentence end for this many tokens may be cut every so many.
_LONGEST_GAP = 32
_SENTENCE_END = runs.byte_class(b".!?")
_SPACE = runs.byte_class(runs.ASCII_SPACE)


def choose_cuts(points: np.ndarray, penalties: np.ndarray, window: int) -> np.ndarray:
    """The cuts that minimise padding plus penalties.

    ``points`` are the places where a window may end, ascending from 0 to the
    total length and at most ``window`` apart; ``penalties`` is the price of
    ending one there. Windows keep the order of the text. The cheapest way
    to end a window at a point comes from the cheapest start within reach,
    which a monotone queue holds at its head, so the time is linear.
    """
    where, price = points.tolist(), penalties.tolist()
    back = [0] * len(where)
    # Entries are (cost so far + position, position, index), costs ascending.
    queue: deque = deque([(0, 0, 0)])
    for j in range(1, len(where)):
        p = where[j]
        while p - queue[0][1] > window:
            queue.popleft()
        best, _, back[j] = queue[0]
        # best - p + window is the cost before plus this window's padding.
        total = best + window + price[j]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, p, j))
    cuts = [len(where) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return points[cuts[::-1]]


def _cut_points(ends: np.ndarray, sentences: np.ndarray, sentence_price: float,
                word_price: float) -> tuple[np.ndarray, np.ndarray]:
    """Document ends, sentence ends and, in long stretches without either,
    regular places in between, each with its price."""
    price = {0: 0.0}
    points = np.unique(np.concatenate(([0], ends, sentences)))
    prices = np.full(len(points), sentence_price)
    prices[np.searchsorted(points, ends)] = price[0]
    gaps = np.diff(points)
    long = np.flatnonzero(gaps > _LONGEST_GAP)
    if len(long):
        step = _LONGEST_GAP // 2
        more = (gaps[long] - 1) // step
        first = np.repeat(points[long], more)
        nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        points = np.concatenate((points, first + nth * step))
        prices = np.concatenate((prices, np.full(len(nth), word_price)))
        order = np.argsort(points, kind="stable")
        points, prices = points[order], prices[order]
    return points, prices


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = 1024,
         end_id: int = 0, sentence_price: float = 4, word_price: float = 8) -> DataFrame:
    """Pack the token ids of all texts into windows of at most ``window`` ids.

    A document is its tokens followed by ``end_id``; a null or empty text is
    that id alone. Documents keep the order in which a task reads them. Windows
    end at document or sentence ends; a cut inside a document costs
    ``sentence_price`` and one inside a long sentence ``word_price``, in tokens
    of padding. Every id lies in exactly one piece.

    Returns a row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and the piece's ``offset`` in that window. Repeated
    documents are packed as often as they occur. For tokenizers that keep
    white space. Each block of a few MB of text is packed for itself, so memory
    does not depend on the size of a partition.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = (f"`{doc_id}` {kind}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(tokenizer, keep_space=True, keep_ids=True)
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in runs.blocks(batch.column(1)):
                starts, counts, ids = encoder.block(block)
                before = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
                first = before[np.searchsorted(starts, block.offsets)]
                ends = first[1:] + np.arange(1, block.rows + 1)
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                # A sentence ends where its last byte is followed by white space.
                own = starts[1:]
                stops = own[_SENTENCE_END[block.data[own - 1]] & _SPACE[block.data[own]]]
                doc = np.searchsorted(block.offsets, stops, "right") - 1
                sentences = before[np.searchsorted(starts, stops)] + doc
                cuts = choose_cuts(*_cut_points(ends, sentences, sentence_price, word_price), window)
                edges = np.union1d(cuts, ends)
                begin, end = np.concatenate(([0], edges[:-1])), edges
                if begin[0] == end[0]:
                    begin, end = begin[1:], end[1:]
                doc = np.searchsorted(ends, begin, "right")
                seq = np.searchsorted(cuts, begin, "right") - 1
                raw = ids.tobytes()
                doc_start = np.concatenate(([0], ends[:-1]))[doc]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(doc + block.first)),
                    pa.array(begin - doc_start), pa.array(end - begin),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()),
                    pa.array(np.diff(np.concatenate(([0], ends)))[doc]),
                    pa.array(seq + sequence), pa.array(begin - cuts[seq])],
                    [doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                sequence += len(cuts) - 1

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(packed, schema)
