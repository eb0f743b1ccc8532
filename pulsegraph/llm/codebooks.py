"""Compression of vectors to a few small codes.

A vector is cut into equal parts. Each part position has a codebook of a few
entries, and a part is stored as the number of its nearest entry. The entries are
found by Lloyd's method in whole numbers, so every run gives the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.state import RunFolder

# Larger components than this would overflow a squared distance.
_LARGEST = 1 << 28


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``parts`` to every entry."""
    top = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    # Floating point is exact up to 2**53, and much faster.
    kind = float if 4 * int(top) ** 2 * max(1, parts.shape[1]) < 1 << 53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray,
             far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and the distance to it, ties to the lower index.

    ``code`` and ``far`` are the results for the entries before some of them
    ``moved``. A part whose entry stayed is compared with the moved ones alone, as no
    other can have come nearer; the rest are compared with all entries.
    """
    code, far = code.copy(), far.copy()
    active = np.flatnonzero(moved)
    again = moved[code]
    stays = np.flatnonzero(~again)
    if len(active) and len(stays):
        found = distances(parts[stays], entries[active])
        best = found.argmin(1)
        near, entry = found[np.arange(len(stays)), best], active[best]
        better = (near < far[stays]) | ((near == far[stays]) & (entry < code[stays]))
        code[stays[better]], far[stays[better]] = entry[better], near[better]
    again = np.flatnonzero(again)
    if len(again):
        found = distances(parts[again], entries)
        code[again] = found.argmin(1)
        far[again] = found.min(1)
    return code, far


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.flatten(), np.int64).reshape(len(column), width)


def _column(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), kind))


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray, first: bool) -> DataFrame:
    """``state`` with the codes and distances for the present codebooks."""
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), parts * width)
            if np.abs(vectors).max(initial=0) > _LARGEST:
                raise ValueError("a component is too large for exact distances")
            shape = (len(vectors), parts)
            code = np.zeros(shape, np.int64) if first else _matrix(batch.column(2), parts)
            far = np.zeros(shape, np.int64) if first else _matrix(batch.column(3), parts)
            for p in range(parts):
                own = vectors[:, p * width:(p + 1) * width]
                code[:, p], far[:, p] = reassign(own, books[p], moved[p], code[:, p], far[:, p])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], _column(code, pa.int32()), _column(far, pa.int64())], batch.schema.names)

    return state.mapInArrow(assign, state.schema)


def _updated(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floor of the mean of its parts; unused ones stay."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), parts * width).reshape(-1, width)
            slot = (_matrix(batch.column(1), parts) + np.arange(parts) * entries).ravel()
            order = np.argsort(slot, kind="stable")
            used, begin = np.unique(slot[order], return_index=True)
            if len(used):
                sums[used] += np.add.reduceat(vectors[order], begin)
                count += np.bincount(slot, minlength=len(count))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count), _column(sums, pa.int64())],
                                         ["slot", "n", "total"])

    found = (state.select("vector", "code").mapInArrow(totals, "slot long, n long, total array<long>")
             .groupBy("slot").agg(F.sum("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(width)]))
    books = books.reshape(-1, width).copy()
    # One row for each entry of each codebook.
    for slot, n, *total in found.collect():
        if n:
            books[slot] = [int(x) // n for x in total]
    return books.reshape(parts, entries, width)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16,
             rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with ``code`` (entry numbers in part order) and ``error``
    (squared distance to those entries) in place of the vector, and the codebooks as
    an array of parts, entries and components.

    Components are multiplied by ``scale`` and rounded down. The codebooks start as the
    parts of the vectors with the smallest keys and are moved ``rounds`` times. Rows
    whose vector is null, empty or holds a null or non-finite component are left out,
    as are vectors of another length than the one with the smallest key. Fewer rows than
    ``entries`` give as many entries as there are rows, and repeated rows count each
    time. Components beyond 2**28 after scaling are an error. Other columns are kept;
    those named like the two new ones are replaced.

    Codes, distances and vectors go from round to round as tables in the shared
    checkpoint folder, each dropped when the next but one is written. Only the
    codebooks are on the driver.
    """
    kept = [c for c in vectors.columns if c not in (vector, "code", "error")]
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(usable & (F.size(vector) > 0)).select(
        F.struct(*kept).alias("row"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    start = np.array([r.vector for r in _first(rows, key, entries)], np.int64)
    if not len(start):
        empty = vectors.where("false").select(*kept, F.array(F.lit(0)).alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    state = rows.where(F.size("vector") == start.shape[1]).select(
        "row", "vector", F.array(F.lit(0)).alias("code"), F.array(F.lit(0).cast("long")).alias("far"))
    moved = np.ones(books.shape[:2], bool)
    run = RunFolder(vectors.sparkSession, "codebooks")
    for n in range(rounds + 1):
        state = run.write(f"round-{n}", _assigned(state, books, moved, first=n == 0))
        run.drop(f"round-{n - 1}")
        if n < rounds:
            before, books = books, _updated(state, books)
            moved = (books != before).any(2)
    return state.select("row.*", "code", F.aggregate("far", F.lit(0).cast("long"), lambda a, x: a + x).alias("error")), books


def _first(rows: DataFrame, key: str, n: int) -> list:
    """The ``n`` rows with the smallest keys that are as long as the first of them."""
    order = [F.col("row")[key].asc_nulls_last(), F.col("vector")]
    first = rows.orderBy(*order).limit(1).collect()
    if not first:
        return []
    return rows.where(F.size("vector") == len(first[0].vector)).orderBy(*order).limit(n).collect()
