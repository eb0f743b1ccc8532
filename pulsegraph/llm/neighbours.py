"""Nearest neighbours by inner product: an NN-descent graph and greedy search.

The graph links each distinct vector with others close to it. It starts from
exact neighbours within small blocks of random-projection orders, more of them
the more vectors there are, and improves by comparing neighbours of neighbours,
in Spark joins, until hardly any link changes. A search walks the graph from each
query's start towards larger inner products until it finds none.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.common import top_k
from pulsegraph.functions.state import checkpoint_root

_BLOCK = 4096
# Two vectors at 60 degrees are on the same side of a random plane with a chance
# of 2/3, so each halving of the blocks' share of the table keeps 2/3 of such pairs.
_KEPT_BY_HALVING = 2 / 3
_LINKS = "array<struct<s:float,w:long>>"


def _matrix(column: pa.Array, kind: type = np.float32) -> np.ndarray:
    """A column of equally long binary vectors as the rows of a matrix."""
    if not len(column):
        return np.zeros((0, 1), kind)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def orders_for(nodes: int, least: int = 4) -> int:
    """Random-projection orders that bring a vector together with about four in
    five of its neighbours in some block, however many vectors there are."""
    together = _KEPT_BY_HALVING ** max(0.0, math.log2(max(1, nodes) / _BLOCK))
    return max(least, math.ceil(1.6 / together))


class NeighbourGraph:
    """A neighbour graph over the vectors of a table, kept in shared storage.

    Vectors that are null, zero or hold a null or non-finite number, or whose
    length is not the commonest one, take no part. Equal vectors are one node, named by their
    smallest id, so a vector that repeats very often costs no more than any other.
    """

    def __init__(self, vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                 degree: int = 20, orders: int = 4, least_change: float = 0.01, most: int = 20):
        """``orders`` is the least number of orders to start from. ``most`` is the
        largest number of neighbours that searches will ask for."""
        self.spark, self.degree, self.most = vectors.sparkSession, degree, most
        self.folder = f"{checkpoint_root(self.spark)}/neighbour_graph/{uuid.uuid4().hex}"
        self.rows = self._save("rows", self._encoded(vectors, vec_id, embedding))
        ranked = top_k(self.rows.select("vec_id", "key"), ["key"], [F.col("vec_id")], most + 1)
        members = self._save("members", ranked.groupBy("key").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
        self.members = members.select("key", F.element_at("ids", 1).alias("node"), "ids")
        length = self.rows.agg(F.max("norm")).first()[0] or 1.0
        firsts = self.rows.join(self.members.select(F.col("node").alias("vec_id")), "vec_id", "left_semi")
        self.size = self.members.count()
        orders = orders_for(self.size, orders)
        self.nodes = self._save("nodes", self._placed(firsts, length, orders))
        self.links = self._descend(self._start(), least_change)

    def _save(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _encoded(self, vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
        """(vec_id, vector as bytes, norm, key of equal vectors)."""
        v = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        v = v.where(F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
        common = v.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
        v = v.where(F.size("v") == (common.n if common else 0))

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat = batch.column(1).flatten().to_numpy(zero_copy_only=False) + 0.0
                rows = flat.reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary()),
                     pa.array(np.linalg.norm(rows, axis=1))], ["vec_id", "vector", "norm"])

        return (v.mapInArrow(encoded, "vec_id long, vector binary, norm double")
                .withColumn("key", F.xxhash64("vector")))

    def _placed(self, rows: DataFrame, length: float, orders: int) -> DataFrame:
        """Nodes with a unit vector and their places in random-projection orders.

        One more component makes all vectors equally long, so that closeness on
        the sphere means a large inner product whatever the original lengths.
        """

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                v = _matrix(batch.column(1), np.float64) / length
                v = np.column_stack((v, np.sqrt(np.maximum(0, 1 - (v * v).sum(1)))))
                planes = np.random.default_rng(11).standard_normal((v.shape[1], orders * 16))
                side = (v @ planes).reshape(len(v), orders, 16)
                places = (side[:, :, :15] > 0) @ (1 << np.arange(14, -1, -1)) + 1 / (1 + np.exp(-side[:, :, 15]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1),
                     pa.array([r.tobytes() for r in v.astype(np.float16)], pa.binary()),
                     pa.array(list(places), pa.list_(pa.float64()))], ["node", "vector", "unit", "places"])

        return rows.select("vec_id", "vector").mapInArrow(
            placed, "node long, vector binary, unit binary, places array<double>")

    def _start(self) -> DataFrame:
        """Exact neighbours within blocks of each order, merged."""
        degree = self.degree

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, units = batch.column(0).to_numpy(), _matrix(batch.column(1), np.float16).astype(np.float32)
                turns = np.split(np.arange(len(ids)), np.flatnonzero(np.diff(batch.column(2).to_numpy())) + 1)
                for own in (b for t in turns for b in np.array_split(t, max(1, round(len(t) / _BLOCK)))):
                    k = min(degree, len(own) - 1)
                    for some in np.array_split(own, max(1, len(own) // 512)) if k else ():
                        close = _closeness(units[some], units[own])
                        close[np.arange(len(some)), some - own[0]] = -np.inf
                        best = np.argpartition(-close, k - 1, axis=1)[:, :k]
                        yield _link_batch(ids[some], ids[own][best], np.take_along_axis(close, best, 1))

        found = (self.nodes.select("node", "unit", F.posexplode("places").alias("turn", "place"))
                 .repartitionByRange("turn", "place").sortWithinPartitions("turn", "place", "node")
                 .select("node", "unit", "turn").mapInArrow(near, f"node long, links {_LINKS}"))
        return self._save("links_0", self._best(found))

    def _best(self, lists: DataFrame) -> DataFrame:
        """One list of the ``degree`` closest distinct neighbours for each node."""
        ordered = F.sort_array(F.flatten(F.collect_list("links")), asc=False)
        # Equal links are next to each other.
        first = F.filter("links", lambda x, i: F.coalesce(x["w"] != F.get("links", i - 1)["w"], F.lit(True)))
        return (lists.groupBy("node").agg(ordered.alias("links"))
                .select("node", F.slice(first, 1, self.degree).alias("links")))

    def _around(self, links: DataFrame) -> DataFrame:
        """Each node with its neighbours and the closest of the nodes that link to it."""
        forward = links.select("node", F.explode("links").alias("l")).select("node", "l.w", "l.s")
        back = top_k(forward.select(F.col("w").alias("node"), F.col("node").alias("w"), "s"),
                     ["node"], [F.desc("s"), F.col("w")], self.degree)
        return forward.select("node", "w").unionByName(back.select("node", "w")).distinct()

    def _descend(self, links: DataFrame, least_change: float) -> DataFrame:
        """Compare the neighbours around each node with each other and keep what
        is closer than a node's present neighbours."""
        degree = self.degree

        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [], [], []
                for members in batch.column(0):
                    own = members.values
                    ids, floor = own.field("w").to_numpy(), own.field("floor").to_numpy()
                    units = _matrix(own.field("unit"), np.float16).astype(np.float32)
                    close = _closeness(units, units)
                    np.fill_diagonal(close, -np.inf)
                    a, b = np.nonzero(close > floor[:, None])
                    for column, values in zip(out, (ids[a], ids[b], close[a, b])):
                        column.append(values)
                if out[0]:
                    a, b, s = (np.concatenate(x) for x in out)
                    pairs, first = np.unique(np.column_stack((a, b)), axis=0, return_index=True)
                    yield _link_batch(pairs[:, 0], pairs[:, 1:], s[first][:, None])

        for n in itertools.count(1):
            full = F.when(F.size("links") >= degree, F.element_at("links", -1)["s"]).otherwise(F.lit(-2.0))
            about = (self.nodes.select("node", "unit").join(links.select("node", full.cast("float").alias("floor")), "node")
                     .withColumnRenamed("node", "w"))
            groups = (self._around(links).join(about, "w").groupBy("node")
                      .agg(F.collect_list(F.struct("w", "floor", "unit")).alias("members")))
            found = groups.select("members").mapInArrow(compared, f"node long, links {_LINKS}")
            better = self._best(links.unionByName(found))
            new = self._save(f"links_{n}", better.join(links.withColumnRenamed("links", "old"), "node")
                             .select("node", "links", F.size(F.array_except("links", "old")).alias("changed")))
            changed, total = new.agg(F.sum("changed"), F.sum(F.size("links"))).first()
            links = new.select("node", "links")
            if (changed or 0) <= least_change * (total or 1):
                return links

    def search(self, queries: DataFrame, k: int = 20, beam: int = 48, expand: int = 12) -> DataFrame:
        """The ``k`` nearest rows of each row id in ``queries`` (column ``vec_id``),
        itself left out: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

        The walk starts at the query's own node. Each step follows the links of the
        ``expand`` best nodes not yet followed and keeps the ``beam`` best seen. It
        ends when every node kept has been followed. In a graph of over 50,000 nodes
        both numbers grow with the square root of its size.
        Scores are inner products of the original vectors in double precision; ties
        go to the smaller id. Ids without a usable vector have no result.
        """
        if k > self.most:
            raise ValueError(f"the graph was built for at most {self.most} neighbours")
        wider = max(1.0, self.size / 50_000) ** 0.5
        beam, expand = round(beam * wider), round(expand * wider)
        around = self._save(f"around_{uuid.uuid4().hex}", self._around(self.links)
                            .groupBy("node").agg(F.collect_list("w").alias("next")))
        asked = self._save(f"asked_{uuid.uuid4().hex}", self.rows.join(queries.select("vec_id").distinct(), "vec_id")
                           .select(F.col("vec_id").alias("query_id"), "key")
                           .join(self.members.select("key", "node"), "key").select("query_id", "node"))
        start = asked.select(F.col("node").alias("query")).distinct()
        vectors = self.nodes.select("node", "vector")
        origin = vectors.select(F.col("node").alias("query"), F.col("vector").alias("q"))
        seen = start.join(origin, "query").select(
            "query", F.array(F.struct(F.lit(0.0).alias("s"), F.col("query").alias("w"), F.lit(False).alias("done")))
            .alias("found"), "q")

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                s = np.einsum("ij,ij->i", _matrix(batch.column(2), np.float64), _matrix(batch.column(3), np.float64))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(s)], ["query", "w", "s"])

        state = self._save(f"walk_{uuid.uuid4().hex}", seen.select("query", "found"))
        for step in itertools.count():
            open_nodes = F.slice(F.filter("found", lambda x: ~x["done"]), 1, expand)
            follow = state.select("query", F.explode(open_nodes).alias("x")).select("query", F.col("x.w").alias("node"))
            reached = follow.join(around, "node").select("query", F.explode("next").alias("w"))
            if step == 0:
                reached = reached.unionByName(state.select("query", F.col("query").alias("w")))
            known = state.select("query", F.explode("found").alias("x")).select("query", F.col("x.w").alias("w"))
            fresh = reached.distinct()
            if step:
                fresh = fresh.join(known, ["query", "w"], "left_anti")
            new = (fresh.join(vectors.withColumnRenamed("node", "w"), "w").join(origin, "query")
                   .select("query", "w", "vector", "q").mapInArrow(scored, "query long, w long, s double")
                   .groupBy("query").agg(F.collect_list(F.struct("s", "w", F.lit(False).alias("done"))).alias("new")))
            followed = F.transform(open_nodes, lambda x: x["w"])
            old = F.transform("found", lambda x: F.struct(
                x["s"].alias("s"), x["w"].alias("w"), (x["done"] | F.array_contains(followed, x["w"])).alias("done")))
            merged = F.coalesce("new", F.array().cast("array<struct<s:double,w:long,done:boolean>>"))
            if step == 0:
                merged = F.transform(merged, lambda x: F.struct(
                    x["s"].alias("s"), x["w"].alias("w"), (x["w"] == F.col("query")).alias("done")))
            else:
                merged = F.concat(old, merged)
            state = self._save(f"walk_{uuid.uuid4().hex}", state.join(new, "query", "left").select(
                "query", F.slice(F.sort_array(merged, asc=False), 1, max(beam, k + 1)).alias("found")))
            if state.where(F.exists("found", lambda x: ~x["done"])).isEmpty():
                break
        hits = (state.select("query", F.explode("found").alias("x"))
                .select("query", F.col("x.w").alias("node"), F.col("x.s").alias("score"))
                .join(self.members.select("node", "ids"), "node")
                .select("query", "score", F.explode("ids").alias("vec_id")))
        # A query may itself be among the first k + 1.
        hits = top_k(hits, ["query"], [F.desc("score"), F.col("vec_id")], k + 1)
        return (top_k(asked.withColumnRenamed("node", "query").join(hits, "query").where("query_id != vec_id"),
                      ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank")
                .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def _closeness(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of all pairs, rounded so that a pair gets the same value
    wherever it meets."""
    return np.round(some @ others.T, 5)


def _link_batch(nodes: np.ndarray, others: np.ndarray, close: np.ndarray) -> pa.RecordBatch:
    """Rows (node, links) from each node's row of neighbours."""
    each = others.shape[1]
    links = pa.StructArray.from_arrays(
        [pa.array(close.ravel().astype(np.float32)), pa.array(others.ravel().astype(np.int64))], ["s", "w"])
    offsets = pa.array(np.arange(0, len(nodes) * each + 1, each, dtype=np.int32) if each else
                       np.zeros(len(nodes) + 1, np.int32))
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.ListArray.from_arrays(offsets, links)], ["node", "links"])
