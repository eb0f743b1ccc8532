"""Learned lists and churn risk: brute force, planted habits, and nothing from the future. All
rows are made up for the tests."""

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pulsegraph.functions.common import local_epoch_ms
from pulsegraph.operators import churn, posts


def _history(spark, later: bool):
    """Regular users log in every third day; the others stop for good at some time."""
    day, cut = 86_400_000, local_epoch_ms("2025-06-01")
    rng = np.random.default_rng(3)
    rows = []
    for u in range(1100, 1500):
        end = 60 if u % 2 else -int(rng.integers(0, 240))
        rows += [(u, cut + int(d * day + rng.integers(day)), "ios") for d in range(-260, end, 3) if later or d < -1]
    return spark.createDataFrame([r for r in rows if later or r[1] < cut], "uid long, login_time long, client string")


def _risks(spark, logins):
    none = {name: spark.createDataFrame([], schema) for name, schema in {
        "likes": "user_id long, liked_at timestamp", "posts": "owner_id long, created_at timestamp",
        "follows": "follower_id long, followed_at timestamp", "social": "user_id long, at timestamp"}.items()}
    return {r.user_id: (r.lost, r.risk) for r in churn.churn_risk(logins, day="2025-06-01", **none).collect()}


def test_risk_tells_who_is_lost_without_looking_ahead(spark):
    logins = _history(spark, later=True)
    risks = _risks(spark, logins)
    lost, stayed = ([r for gone, r in risks.values() if gone == want] for want in (True, False))
    assert len(stayed) == 200 and len(lost) > 10 and all(0 <= r <= 1 for r in lost + stayed)
    assert np.mean([(a > b) + (a == b) / 2 for a in lost for b in stayed]) > 0.8
    before = _risks(spark, logins.where(F.col("login_time") < local_epoch_ms("2025-06-01")))
    assert before.keys() == risks.keys() and all(abs(before[u][1] - risks[u][1]) < 1e-6 for u in risks)
    assert all(gone for gone, _ in before.values())


def test_risk_without_history(spark):
    logins = spark.createDataFrame([(1100, local_epoch_ms("2025-05-30"), "ios"), (1101, local_epoch_ms("2025-05-10"), "ios"),
                                    (9, local_epoch_ms("2025-05-10"), "ios")], "uid long, login_time long, client string")
    risks = _risks(spark, logins)
    assert risks.keys() == {1100, 1101} and 0 <= risks[1100][1] < risks[1101][1] <= 1
    assert _risks(spark, logins.limit(0)) == {}


def test_best_products_of_a_tag_are_those_of_all_pairs():
    rng = np.random.default_rng(3)
    users, items = rng.standard_normal((40, 4)).astype(np.float32), rng.standard_normal((90, 4)).astype(np.float32)
    tables = [pa.table({name: np.arange(len(v)), factor: list(v)}) for name, factor, v in (("user_id", "uf", users), ("post_id", "pf", items))]
    found = posts._best_products(*tables, 5, 0.5).to_pandas()
    for user, scores in enumerate(users @ items.T):
        best = [i for i in np.argsort(-scores)[:5] if scores[i] >= 0.5]
        assert sorted(found[found.user_id == user].post_id) == sorted(best)
