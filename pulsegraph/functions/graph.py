"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.state import RoundStore


def connected_components(edges: DataFrame, job: str = "components", run_id: str | None = None,
                         max_rounds: int = 100) -> DataFrame:
    """Label every vertex of the edges (a, b) with the smallest vertex id of
    its component: columns ``v`` and ``label``.

    The graph is rewired until each component is a star around its smallest
    vertex. A round first links every vertex's larger neighbours to its
    smallest neighbour, then every vertex and its smaller neighbours to the
    smallest of them. Both keep components whole, and the number of rounds
    grows with the logarithm of the longest path.

    The edges are read once. Each round is written to the shared checkpoint
    folder, so a lost executor costs at most one round and a restart with the
    same ``run_id`` resumes. The smallest neighbours are written too: both
    sides of the join then come from storage, and a vertex with very many
    neighbours is spread over several tasks at run time. No task holds a
    whole component.
    """
    store = RoundStore(edges.sparkSession, job, run_id, edges)
    last = store.last_complete()
    if last is None:
        a, b = F.col("a"), F.col("b")
        last = 0
        # A vertex that only has an edge to itself stays as a star of one.
        store.write(0, edges.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("c")).distinct())
    n = last - last % 2
    star = store.read(n)
    total = _checksum(star)
    while True:
        if n >= 2 * max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        both = star.unionByName(star.select(F.col("c").alias("v"), F.col("v").alias("c")))
        near = store.write(n + 1, both.groupBy("v").agg(F.min("c").alias("m"))
                           .select(F.col("v").alias("c"), F.least("v", "m").alias("m")))
        large = star.join(near, "c").select("v", F.col("m").alias("c")).distinct()
        small = large.groupBy("v").agg(F.min("c").alias("m"))
        rewired = (large.join(small, "v").where(F.col("c") != F.col("m"))
                   .select(F.col("c").alias("v"), F.col("m").alias("c"))
                   .unionByName(small.select("v", F.col("m").alias("c"))).distinct())
        n += 2
        star = store.write(n, rewired)
        before, total = total, _checksum(star)
        if total == before:
            members = star.where(F.col("v") != F.col("c"))
            return (members.select("v", F.col("c").alias("label"))
                    .unionByName(star.select(F.col("c").alias("v"), F.col("c").alias("label")).distinct()))


def _checksum(star: DataFrame) -> tuple:
    """Tells whether a round changed any edge."""
    return tuple(star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "c").cast("decimal(38,0)"))).first())
