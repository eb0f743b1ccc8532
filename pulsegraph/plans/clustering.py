"""Clustering jobs: behaviour vectors, step-time and login-time profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegraph.operators import clustering as C
from pulsegraph.sources import wearables as W
from pulsegraph.sources.tables import Tables

AS_OF = "2025-07-01"


def behaviour_features(spark: SparkSession, root: str) -> DataFrame:
    """One-hot behaviour indexes per real user."""
    t = Tables(spark, root)
    return C.behaviour_features(t.accounts, t.post_likes, t.posts, t.follow_edges, AS_OF)


def behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian-mixture clusters of the behaviour vectors."""
    return C.behaviour_clusters(behaviour_features(spark, root))


def step_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly step-share profile per pedometer user."""
    t = Tables(spark, root)
    return C.step_profiles(W.read_records(spark, t.path("wearable_records")))


def step_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means clusters of hourly step profiles with mean profiles."""
    return C.step_profile_clusters(step_profiles(spark, root))


def login_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Logins per local hour of frequent users."""
    return C.login_profiles(Tables(spark, root).login_log)


def login_time_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means clusters of 24-hour login shares."""
    return C.login_time_clusters(login_profiles(spark, root))


# Reference SQL (DuckDB) over views named like the tables.
LOGIN_PROFILES_SQL = """
WITH p AS (SELECT uid, CAST(floor((login_time + 28800000) / 3600000) % 24 AS INT) AS hour, count(*) AS n
           FROM login_log GROUP BY 1, 2),
t AS (SELECT *, sum(n) OVER (PARTITION BY uid) AS total FROM p)
SELECT uid, hour, n, n / total AS share FROM t WHERE total > 3
"""

STEP_PROFILES_SQL = """
WITH h AS (SELECT uid, CAST(pos - 1 AS INT) AS hour, avg(s) AS mean FROM
             (SELECT uid, unnest(info.steps) AS s, generate_subscripts(info.steps, 1) AS pos
              FROM wearable_records WHERE lower(trim(device)) = 'pedometer') GROUP BY 1, 2),
t AS (SELECT *, max(mean) OVER (PARTITION BY uid) AS peak, sum(mean) OVER (PARTITION BY uid) AS total FROM h)
SELECT uid, hour, mean / total AS share FROM t WHERE peak > 500
"""

BEHAVIOUR_FEATURES_SQL = """
WITH u AS (SELECT user_id, registered_at, lower(trim(gender)) AS g FROM accounts WHERE user_id >= 1075),
c AS (SELECT user_id, f, count(*) AS v FROM (
        SELECT user_id, 0 AS f FROM post_likes
        UNION ALL SELECT p.owner_id, 1 FROM post_likes l JOIN posts p USING (post_id)
        UNION ALL SELECT owner_id, 2 FROM posts WHERE type = 'card'
        UNION ALL SELECT owner_id, 3 FROM posts WHERE type = 'goal'
        UNION ALL SELECT follower_id, 4 FROM follow_edges
        UNION ALL SELECT leader_id, 5 FROM follow_edges) GROUP BY 1, 2
      UNION ALL SELECT user_id, 6, DATE '2025-07-01' - CAST(registered_at + INTERVAL 8 HOUR AS DATE) FROM u)
SELECT DISTINCT user_id, CAST(7 * f + least(6, floor(ln(v))) AS INT) AS index
FROM c WHERE v >= 1 AND user_id IN (SELECT user_id FROM u)
UNION
SELECT user_id, CASE WHEN g = 'f' THEN 50 WHEN g = 'm' THEN 51 ELSE 52 END FROM u
"""
