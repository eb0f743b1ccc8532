"""Source mixing against a word-by-word sharing of the budget."""

import pytest
from pyspark.sql import functions as F

from pulsegraph.llm.mixing import fair_mix, mixed_documents


def shares(sizes, weights=(1, 2, 3), most=3):
    """Fill all sources by weight, fixing those that reach their cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i * 7 % 40 + 1), ["a", "b", "c", None][0 if i % 3 else i % 4]) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "", "z"), (1002, "x  y\tz", "tiny"), (1003, "x " * 3000, "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_and_words_taken(docs):
    got = fair_mix(docs).collect()
    assert len(got) == docs.count()
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = shares(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == pytest.approx(want[source], abs=1)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    assert next(r.size for r in got if r.doc_id == 1002) == 3
    assert sorted(got) == sorted(fair_mix(docs.repartition(5)).collect())


def test_documents_repeat_as_often_as_taken(docs):
    copies = {r.doc_id: r.copies for r in fair_mix(docs).collect()}
    mixed = {r.doc_id: r["count"] for r in mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert mixed == {i: n for i, n in copies.items() if n}


def test_odd_tables(spark, docs):
    assert fair_mix(docs.limit(0)).count() == 0
    empty = docs.where("doc_id in (1000, 1001)")
    assert [(r.size, r.taken) for r in fair_mix(empty).collect()] == [(0, 0), (0, 0)]
    clash = docs.withColumn("size", F.lit("x")).withColumn("taken", F.lit(1))
    assert mixed_documents(clash).columns == clash.columns
