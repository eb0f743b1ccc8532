"""Vector codes against a plain version of the same method, on made-up vectors."""

import math

import numpy as np
import pytest

from pulsegraph.llm.codebooks import compress, reassign


def plain(rows: dict[int, list[float]], parts: int, entries: int, rounds: int):
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(rows.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        codes = {i: [nearest(v[p], books[p])[1] for p in range(parts)] for i, v in cut.items()}
        for p in range(parts):
            for n in range(len(books[p])):
                own = [cut[i][p] for i in cut if codes[i][p] == n]
                if own:
                    books[p][n] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([n for _, n in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("steps", [4, 1000])
def test_codes_match_a_plain_version(spark, steps):
    rng = np.random.default_rng(steps)
    # Few distinct values give many ties.
    rows = {i: (rng.integers(-steps, steps, 8) / steps / 4).tolist() for i in range(150)}
    rows[151] = rows[3]
    odd = [(200, None), (201, [None] * 8), (202, [1.0] * 7 + [float("nan")]), (203, [float("-inf")] * 8), (204, []), (205, [1.0])]
    data = [(i, v, "x", 1) for i, v in [*rows.items(), *odd]]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, vector string, code int").repartition(4)
    got, books = compress(table, parts=4, entries=5, rounds=4)
    want, expected = plain(rows, 4, 5, 4)
    assert got.columns == ["vec_id", "vector", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == want
    assert books.tolist() == expected


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, -1.0])], "vec_id long, embedding array<float>")
    got, books = compress(table, parts=2)
    assert [(r.code, r.error) for r in got.orderBy("vec_id").collect()] == [([0, 0], 0), ([0, 1], 0)]
    assert books.shape == (2, 2, 1)
    got, books = compress(table.where("vec_id > 5"))
    assert got.collect() == [] and got.columns == ["vec_id", "code", "error"] and books.size == 0


def test_only_moved_entries_are_compared_for_parts_that_stay():
    rng = np.random.default_rng(2)
    parts = rng.integers(-5, 5, (500, 2))
    before, after = rng.integers(-5, 5, (2, 6, 2))
    moved = np.array([True, False, True, False, False, True])
    after[~moved] = before[~moved]
    everything = np.ones(6, bool)
    none = np.zeros(500, np.int64)
    code, far = reassign(parts, before, everything, none, none)
    got = reassign(parts, after, moved, code, far)
    want = reassign(parts, after, everything, none, none)
    assert all((a == b).all() for a, b in zip(got, want))
    # Distances to large components are exact too.
    large = np.array([[2**28, -(2**28)]])
    assert reassign(large, -large, np.ones(1, bool), none[:1], none[:1])[1][0] == 2**59
