import random
import re
from collections import Counter

from pulsegraph.operators.goals import peer_goal_recs


def test_peer_goals_equal_a_look_at_every_peer(spark):
    rng = random.Random(3)
    joined = {(u, g) for u in range(50) for g in range(30) if rng.random() < (0.9 if g < 2 else 0.25)}
    size = Counter(g for _, g in joined)
    mid = {(u, g) for u, g in joined if 3 <= size[g] <= 20}
    shared = Counter((u, p) for u, g in mid for p, h in mid if g == h and u != p)
    want = []
    for u in range(50):
        offers = sorted((-n, g, p) for (v, p), n in shared.items() if v == u and n >= 2
                        for q, g in joined if q == p and (u, g) not in joined)
        want += [(u, g, p, -n) for n, g, p in offers[:8]]
    members = spark.createDataFrame(sorted(joined), "user_id long, goal_id long")
    got = peer_goal_recs(members, (3, 20), k=8)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    # Pairs of users are counted where they arise, not sent on one by one.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\d+L, peer_id#\d+L", plan)
