"""Approximate and model-based jobs: accuracy bounds on rows the tests build,
and recovery of planted structure with fixed seeds."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pulsegraph.operators import clustering, health, posts


def test_approx_post_likers_error_bounds(spark):
    day = dt.datetime(2025, 6, 1, 4, 0, tzinfo=dt.timezone.utc)
    rows = []
    # post 1: 3,000 distinct likers on one local day, some liking twice
    for u in range(3000):
        rows.append((10_000 + u, 1, day))
        if u % 7 == 0:
            rows.append((10_000 + u, 1, day + dt.timedelta(minutes=5)))
    # post 2: 40 likers; post 3: one liker; the same post on a second day
    rows += [(20_000 + u, 2, day) for u in range(40)]
    rows += [(30_000, 3, day), (30_000, 3, day + dt.timedelta(days=1))]
    likes = spark.createDataFrame(rows, "user_id bigint, post_id bigint, liked_at timestamp")
    got = {(r.post_id, r.day.isoformat()): r.likers for r in posts.approx_post_likers(likes).collect()}
    assert set(got) == {(1, "2025-06-01"), (2, "2025-06-01"), (3, "2025-06-01"), (3, "2025-06-02")}
    assert abs(got[(1, "2025-06-01")] - 3000) <= 0.05 * 3000
    assert abs(got[(2, "2025-06-01")] - 40) <= 1
    assert got[(3, "2025-06-01")] == 1 and got[(3, "2025-06-02")] == 1


def test_approx_step_quantiles_rank_error(spark):
    rnd = random.Random(3)
    totals = [(i, rnd.randint(0, 200_000)) for i in range(20_000)]
    df = spark.createDataFrame(totals, "uid bigint, total bigint")
    values = sorted(t for _, t in totals)
    n = len(values)
    for r in health.approx_step_quantiles(df).collect():
        below = sum(1 for v in values if v < r.steps)
        at_most = sum(1 for v in values if v <= r.steps)
        target = r.q * n
        # some rank of the returned value lies within 1% of n of q * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


def _profile_rows(peak_hours, users, start):
    rows = []
    for u in range(users):
        for h in range(24):
            share = 0.9 / len(peak_hours) if h in peak_hours else 0.1 / (24 - len(peak_hours))
            rows.append((start + u, h, share))
    return rows


def test_step_profile_clusters_recover_planted_groups(spark):
    rows = _profile_rows({6, 7, 8}, 30, 1) + _profile_rows({19, 20, 21}, 20, 100)
    profiles = spark.createDataFrame(rows, "uid bigint, hour int, share double")
    out = clustering.step_profile_clusters(profiles, k=2).collect()
    sizes = sorted({(r.cluster, r.users) for r in out}, key=lambda x: x[1])
    assert [s for _, s in sizes] == [20, 30]
    morning = next(c for c, s in sizes if s == 30)
    peak = max((r for r in out if r.cluster == morning), key=lambda r: r.share)
    assert peak.hour in (6, 7, 8)


def test_login_time_clusters_recover_planted_groups(spark):
    rows = [(u, h, n, share) for u, h, share in _profile_rows({9, 10}, 25, 1) + _profile_rows({22, 23}, 15, 500)
            for n in [int(share * 100)] if n > 0]
    profiles = spark.createDataFrame(rows, "uid bigint, hour int, n bigint, share double")
    out = clustering.login_time_clusters(profiles, k=2).collect()
    assert sorted({r.users for r in out}) == [15, 25]


def test_behaviour_clusters_separate_planted_groups(spark):
    # two planted behaviour patterns over the 53-wide one-hot layout: in each
    # of the seven feature blocks, light users fall in buckets 0-2 and heavy
    # users in buckets 4-6; gender at 50 or 51
    rnd = random.Random(9)
    rows = []
    for u in range(120):
        heavy = u >= 60
        for f in range(7):
            rows.append((u, 7 * f + (rnd.randint(4, 6) if heavy else rnd.randint(0, 2))))
        rows.append((u, 50 + rnd.randint(0, 1)))
    feats = spark.createDataFrame(rows, "user_id bigint, index int")
    out = clustering.behaviour_clusters(feats, k=2, iterations=30).collect()
    assert len(out) == 120
    light = [r.cluster for r in out if r.user_id < 60]
    heavy = [r.cluster for r in out if r.user_id >= 60]
    major_light = max(set(light), key=light.count)
    major_heavy = max(set(heavy), key=heavy.count)
    assert major_light != major_heavy
    agree = light.count(major_light) + heavy.count(major_heavy)
    assert agree >= 0.9 * len(out)


@pytest.mark.parametrize("implicit", [False, True])
def test_als_factors_rank_held_out_likes_of_the_same_group_higher(spark, implicit):
    rnd = random.Random(5)
    group_a_posts, group_b_posts = list(range(500, 530)), list(range(600, 630))
    train, held = [], []
    for u in range(2000, 2040):
        mine = group_a_posts if u < 2020 else group_b_posts
        liked = rnd.sample(mine, 20)
        train += [(u, p, 1.0) for p in liked[:-1]]
        held.append((u, liked[-1]))
    # a few cross-group likes, so that both groups are linked
    train += [(2000, 600, 1.0), (2021, 500, 1.0)]
    ratings = spark.createDataFrame(train, "user_id bigint, post_id bigint, rating double")
    uf, pf = posts.als_factors(ratings, rank=4, iterations=15, reg=0.05, seed=11, implicit=implicit, alpha=40.0)
    uf = {r.user_id: r.uf for r in uf.collect()}
    pf = {r.post_id: r.pf for r in pf.collect()}

    def score(u, p):
        return sum(a * b for a, b in zip(uf[u], pf[p]))

    wins = 0
    for u, p in held:
        other = (group_b_posts if u < 2020 else group_a_posts)[u % 30]
        if p in pf and score(u, p) > score(u, other):
            wins += 1
    assert wins >= 0.9 * len(held)


def test_dense_index_is_dense_and_one_to_one(spark):
    ids = spark.createDataFrame([(i * 1_000_000_007,) for i in range(1, 500)] + [(7,), (7,)], "post_id bigint")
    idx = posts.dense_index(ids.repartition(5), "post_id", "i").collect()
    assert sorted(r.i for r in idx) == list(range(500))
    assert len({r.post_id for r in idx}) == 500


def test_trending_score_counts_followers_and_others_apart(spark):
    likes = [(u, 1) for u in range(2000, 2007)] + [(3000, 3)]
    cards = spark.createDataFrame([(1, 1100), (2, 1100), (3, 1200), (4, 1200), (5, 1300)], "post_id long, owner_id long") \
        .withColumn("type", F.lit("card"))
    follows = [(1100, u) for u in range(2000, 2005)] + [(1200, 2000), (1300, 2000)]
    counts = posts.class_counts(cards, spark.createDataFrame(likes, "user_id long, post_id long"),
                                spark.createDataFrame(follows, "leader_id long, follower_id long"))
    got = {r.owner_id: r for r in posts.hot_post_scores(counts).collect()}
    assert (got[1100].post_id, round(got[1100].score, 6), round(got[1100].decayed, 6)) == (1, 4.158883, 2.079442)
    # One like scores below zero, but a post without likes never takes its place.
    assert got[1200].post_id == 3 and got[1200].score < 0 and set(got) == {1100, 1200}
