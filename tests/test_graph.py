"""Graph jobs checked against brute-force versions on small graphs that the
tests build, including repeated edges, self-edges and a hot group."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsegraph.functions.common import (pair_within_groups, ranked_head, salted_join)
from pulsegraph.operators import social


def _edges(spark, rows):
    return spark.createDataFrame(rows, "leader_id bigint, follower_id bigint")


def test_pair_within_groups_equals_plain_join(spark):
    # group 1 is hot (60 rows), group 2 small, group 3 has one row
    left = [(1, i) for i in range(60)] + [(2, 100), (2, 101), (3, 200)]
    right = [(1, 1000 + i) for i in range(40)] + [(2, 300), (3, 400), (4, 500)]
    ldf = spark.createDataFrame(left, "g bigint, a bigint")
    rdf = spark.createDataFrame(right, "g bigint, b bigint")
    got = sorted(tuple(r) for r in pair_within_groups(ldf, rdf, ["g"], "a", "b", chunk_rows=7)
                 .select("g", "a", "b").collect())
    want = sorted((g, a, b) for g, a in left for g2, b in right if g == g2)
    assert got == want


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, "f" if i % 3 else "m") for i in range(500)], "user_id bigint, gender string")
    small = spark.createDataFrame([(1, "f"), (2, "f"), (3, "m"), (4, "x")], "goal_id bigint, gender string")
    got = sorted(tuple(r) for r in salted_join(big, small, ["gender"], buckets=5)
                 .select("user_id", "goal_id").collect())
    want = sorted((u, g) for u, ug in [(i, "f" if i % 3 else "m") for i in range(500)]
                  for g, gg in [(1, "f"), (2, "f"), (3, "m"), (4, "x")] if ug == gg)
    assert got == want


def test_common_follower_pairs_brute_force(spark):
    rows = [(1, 10), (2, 10), (3, 10), (1, 11), (2, 11), (3, 12), (1, 12), (4, 13)]
    # follower 20 follows many leaders: a hot group
    rows += [(l, 20) for l in range(1, 30)]
    follows = _edges(spark, rows).distinct()
    leaders = spark.createDataFrame([(i,) for i in range(1, 30)], "user_id bigint")
    got = {(r.a, r.b): r.common for r in social.common_follower_pairs(follows, leaders).collect()}
    by_follower = defaultdict(set)
    for leader, follower in set(rows):
        by_follower[follower].add(leader)
    want = Counter()
    for ls in by_follower.values():
        for a, b in itertools.permutations(sorted(ls), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_mutual_components_match_union_find(spark):
    # a long mutual chain 100-101-...-140, a triangle, one-way edges, a
    # self-edge and repeats
    rows = []
    for i in range(100, 140):
        rows += [(i, i + 1), (i + 1, i)]
    rows += [(7, 8), (8, 7), (8, 9), (9, 8), (9, 7), (7, 9), (7, 9)]
    rows += [(50, 51), (52, 53), (53, 53)]
    edges = _edges(spark, rows)
    got = {r.user_id: r.component for r in social.mutual_components(edges).collect()}
    mutual = {(f, l) for l, f in rows if (f, l) in {(l2, f2) for l2, f2 in rows} and f != l}
    assert got == _union_find(mutual)


def _pagerank_numpy(edges, tol=1e-4, reset=0.15):
    edges = sorted({(s, d) for s, d in edges if s != d})
    nodes = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(nodes)}
    out = Counter(s for s, _ in edges)
    r = np.full(len(nodes), reset)
    while True:
        s = np.zeros(len(nodes))
        for a, b in edges:
            s[idx[b]] += r[idx[a]] / out[a]
        new = reset + (1 - reset) * s
        delta = np.abs(new - r).max()
        r = new
        if delta <= tol:
            return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration_and_resumes(spark):
    rows = [(2, 1), (3, 1), (1, 2), (3, 2), (4, 3), (1, 4), (5, 1), (5, 5), (2, 1)]
    # (leader, follower): rank flows follower -> leader
    edges = _edges(spark, rows)
    want = _pagerank_numpy([(f, l) for l, f in rows])
    got = {r.user_id: r.rank for r in social.pagerank(edges, run_id="pr-test-a").collect()}
    assert set(got) == set(want)
    for v in want:
        assert abs(got[v] - want[v]) < 1e-3
    # a second call with the same run id resumes from the stored rounds and
    # gives the same ranks without recomputing from scratch
    again = {r.user_id: r.rank for r in social.pagerank(edges, run_id="pr-test-a").collect()}
    assert again == got


def test_pagerank_of_slow_graphs_needs_few_steps(spark):
    # Two users with many followers pass their rank back and forth: plain steps take over 90.
    rows = [(1, f) for f in range(100, 2100)] + [(1, 2), (2, 1), (2, 3), (4, 3)]
    want = _pagerank_numpy([(f, l) for l, f in rows], tol=1e-9)
    got = {r.user_id: r.rank for r in social.pagerank(_edges(spark, rows), max_rounds=40).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) for v in want) < 1e-3


def test_also_followed_excludes_self_followed_and_disliked(spark):
    rows = [(l, f) for f in range(2000, 2010) for l in (1100, 1101, 1102)]
    rows += [(1100, 3000), (1101, 3001)]
    follows = _edges(spark, rows).distinct()
    active = spark.createDataFrame([(1100,), (1101,), (1102,)], "user_id bigint")
    dislikes = spark.createDataFrame([(3000, 1102)], "user_id bigint, candidate_id bigint")
    recs = social.also_followed(follows, active, dislikes, min_common=5)
    got = {(r.user_id, r.candidate_id): r.score for r in recs.collect()}
    # user 3000 follows 1100, whose neighbours are 1101 and 1102; 1102 is disliked
    assert got[(3000, 1101)] == 10
    assert (3000, 1102) not in got
    # followers of all three leaders get nothing: they follow every candidate
    assert not any(u in range(2000, 2010) for u, _ in got)
    assert all(u != c for u, c in got)


def test_ranked_head_matches_a_plain_window(spark):
    rnd = random.Random(2)
    # group 1 is large enough to be split into chunks; group 3 has no need row
    rows = [(1, i, rnd.randint(0, 20)) for i in range(300)] + [(2, i, rnd.randint(0, 5)) for i in range(10)]
    rows += [(3, 1, 1)]
    df = spark.createDataFrame(rows, "g bigint, item bigint, score bigint")
    need = spark.createDataFrame([(1, 37), (2, 4)], "g bigint, need int")
    order = [F.col("score").desc(), F.col("item")]
    got = sorted(tuple(r) for r in ranked_head(df, ["g"], order, need, rank_col="r", chunks=7)
                 .select("g", "item", "r").collect())
    plain = (df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
             .join(need, "g").where(F.col("r") <= F.col("need")).select("g", "item", "r"))
    assert got == sorted(tuple(r) for r in plain.collect())


def test_rec_hit_rate_and_histograms_match_brute_force(spark):
    # user 1: 3 distinct recs (one repeated), acted on 2 of them and on 1 other item;
    # user 2: recs but no actions (left out); user 3: actions only (left out)
    recs = [(1, 10), (1, 11), (1, 12), (1, 12), (2, 20), (4, 40), (4, 41)]
    actions = [(1, 10), (1, 11), (1, 99), (1, 10), (3, 30), (4, 50)]
    r = spark.createDataFrame(recs, "user_id bigint, item_id bigint")
    a = spark.createDataFrame(actions, "user_id bigint, item_id bigint")
    rate = social.rec_hit_rate(r, a)
    got = {x.user_id: (x.hits, x.n, round(x.precision, 6)) for x in rate.collect()}
    assert got == {1: (2, 3, round(2 / 3, 6)), 4: (0, 2, 0.0)}
    users = spark.createDataFrame([(1, " F"), (4, None)], "user_id bigint, gender string")
    hist = {(x.kind, x.gender, x.value): x.users for x in social.rec_hit_histograms(rate, a, users).collect()}
    assert hist == {("hits", None, 2): 1, ("hits", None, 0): 1,
                    ("acted_items", None, 3): 1, ("acted_items", None, 1): 1,
                    ("gender_hits", "f", 2): 1, ("gender_hits", None, 0): 1}


def test_every_large_group_is_split(spark):
    # 12,000 groups above the chunk size
    left = spark.range(36_000).select((F.col("id") % 12_000).alias("g"), F.col("id").alias("a"))
    right = spark.range(24_000).select((F.col("id") % 12_000).alias("g"), F.col("id").alias("b"))
    pairs = pair_within_groups(left, right, ["g"], "a", "b", chunk_rows=2)
    plain = left.join(right, "g")
    assert pairs.count() == plain.count() == 72_000
    assert pairs.select("g", "a", "b").exceptAll(plain.select("g", "a", "b")).isEmpty()
