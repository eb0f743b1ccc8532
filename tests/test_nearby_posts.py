import math
import random
from collections import Counter

import pytest

from pulsegraph.operators import posts as P


def _near(a, b):
    cosang = (math.sin(math.radians(a[0])) * math.sin(math.radians(b[0]))
              + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.cos(math.radians(a[1]) - math.radians(b[1])))
    return round(math.degrees(math.acos(max(-1.0, min(1.0, cosang)))) * 60 * 1.1515 * 1609.344) < 10000


def _town(users=60, posts=90, seed=3):
    """A crowded map cell, a quiet one, and likes of some posts by many users."""
    rng = random.Random(seed)
    places = {u: (30 + rng.random() * 0.099, 120 + rng.random() * 0.099) for u in range(2000, 2000 + users)}
    places |= {u: (31.01 + u % 3 * 0.01, 121.01) for u in range(3000, 3005)}
    likes = [(rng.choice(list(places)), int(posts * rng.random() ** 2)) for _ in range(users * 12)]
    likes += [(9999, p) for p in range(0, posts, 7)]
    follows = {(rng.choice(list(places)), rng.choice(list(places))) for _ in range(users * 6)}
    return places, likes, {(a, b) for a, b in follows if a != b}


def _frames(spark, places, likes, follows):
    return (spark.createDataFrame([(u, *at) for u, at in places.items()], "user_id bigint, lat double, lon double"),
            spark.createDataFrame([(p, "card" if p % 5 else "video") for p in {p for _, p in likes}], "post_id bigint, type string"),
            spark.createDataFrame(likes, "user_id bigint, post_id bigint"),
            spark.createDataFrame(list(follows), "follower_id bigint, leader_id bigint"))


def _expected(places, likes, follows, k):
    count, out = Counter(p for _, p in likes), set()
    for u in {f for f, _ in follows}:
        cell = [int(c * 10) for c in places[u]]
        near = {v for v, at in places.items() if v != u and (u, v) not in follows
                and [int(c * 10) for c in at] == cell and _near(places[u], at)}
        found = {p for v, p in likes if v in near and p % 5}
        out |= {(u, p, count[p]) for p in sorted(found, key=lambda p: (-count[p], p))[:k]}
    return out


@pytest.mark.parametrize("k, likers", [(5, 2), (5, 64), (30, 3), (100, 64)])
def test_lists_equal_all_pairs_of_neighbours(spark, k, likers):
    town = _town()
    got = P.nearby_posts(*_frames(spark, *town), k=k, likers=likers, chunk_rows=7).collect()
    assert {tuple(r) for r in got} == _expected(*town, k)
    assert len(got) == len({(r.user_id, r.post_id) for r in got})


def test_crowded_cells_are_not_paired(spark, monkeypatch):
    town = _town(users=300)

    def paired(*args, **kwargs):
        raise AssertionError("neighbours were paired")

    monkeypatch.setattr(P, "nearby_users", paired)
    got = P.nearby_posts(*_frames(spark, *town), k=10).collect()
    assert {tuple(r) for r in got} == _expected(*town, 10)
