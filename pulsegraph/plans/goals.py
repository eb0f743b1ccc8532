"""Jobs over goals: gender-leaning goals, peer goal recommendations, streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegraph.functions.common import memberships
from pulsegraph.operators import engagement as E
from pulsegraph.operators import goals as G
from pulsegraph.sources.tables import Tables


def gender_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals whose membership leans to one gender."""
    t = Tables(spark, root)
    return G.gender_goals(memberships(t.goal_log), t.accounts)


def gender_goal_recs(spark: SparkSession, root: str) -> DataFrame:
    """Gender-leaning goals of each real user's gender not yet joined."""
    t = Tables(spark, root)
    members = memberships(t.goal_log)
    return G.gender_goal_recs(members, t.accounts, G.gender_goals(members, t.accounts))


def peer_goal_recs(spark: SparkSession, root: str) -> DataFrame:
    """Goals of peers sharing several mid-sized goals."""
    return G.peer_goal_recs(memberships(Tables(spark, root).goal_log))


def goal_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of goals per membership size."""
    return G.goal_size_histogram(memberships(Tables(spark, root).goal_log))


def checkin_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct local check-in days per real user."""
    return G.checkin_days(Tables(spark, root).goal_log)


def max_goal_streak(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive check-in days within one goal."""
    return G.max_goal_streak(Tables(spark, root).goal_log)


def streak_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Users by longest streak, alone and crossed with activity counts."""
    t = Tables(spark, root)
    act = E.user_activity(t.follow_edges, t.post_likes, t.social_log, t.posts)
    act = act.where(act.feature.isin("following", "likes", "comments", "posts"))
    return G.streak_histograms(G.max_goal_streak(t.goal_log), act)


# Reference SQL (DuckDB) over views named like the tables.
_MEMBERS = "m AS (SELECT DISTINCT user_id, goal_id FROM goal_log WHERE action = 'join')"

GENDER_GOALS_SQL = f"""
WITH {_MEMBERS},
c AS (SELECT m.goal_id, lower(trim(a.gender)) AS gender, count(*) AS members
      FROM m JOIN accounts a USING (user_id)
      WHERE m.user_id >= 1075 AND a.gender IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, count(*) OVER (PARTITION BY goal_id) AS ng,
             row_number() OVER (PARTITION BY goal_id ORDER BY members DESC, gender) AS rn FROM c)
SELECT goal_id, gender, members FROM r WHERE rn = 1 AND ng >= 2 AND members > 30
"""

PEER_GOAL_RECS_SQL = f"""
WITH {_MEMBERS},
sz AS (SELECT goal_id FROM m GROUP BY 1 HAVING count(*) BETWEEN 10 AND 800),
mid AS (SELECT * FROM m WHERE goal_id IN (SELECT goal_id FROM sz)),
pr AS (SELECT a.user_id, b.user_id AS peer_id, count(*) AS shared
       FROM mid a JOIN mid b ON a.goal_id = b.goal_id AND a.user_id <> b.user_id
       GROUP BY 1, 2 HAVING count(*) >= 2),
o AS (SELECT pr.user_id, pm.goal_id, pr.peer_id, pr.shared FROM pr JOIN m pm ON pm.user_id = pr.peer_id
      WHERE NOT EXISTS (SELECT 1 FROM m x WHERE x.user_id = pr.user_id AND x.goal_id = pm.goal_id))
SELECT user_id, goal_id, peer_id, shared FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, goal_id, peer_id) rn FROM o)
WHERE rn <= 100
"""

GOAL_SIZE_HISTOGRAM_SQL = f"""
WITH {_MEMBERS}
SELECT size, count(*) AS goals FROM (SELECT goal_id, count(*) AS size FROM m GROUP BY 1) GROUP BY 1
"""

CHECKIN_DAYS_SQL = """
SELECT user_id, count(DISTINCT CAST("at" + INTERVAL 8 HOUR AS DATE)) AS days
FROM goal_log WHERE action = 'checkin' AND user_id >= 1075 GROUP BY 1
"""

MAX_GOAL_STREAK_SQL = """
WITH d AS (SELECT DISTINCT user_id, goal_id, CAST("at" + INTERVAL 8 HOUR AS DATE) AS day
           FROM goal_log WHERE action = 'checkin'),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, goal_id ORDER BY day) AS INT) AS grp FROM d),
s AS (SELECT user_id, goal_id, count(*) AS streak FROM g GROUP BY user_id, goal_id, grp)
SELECT user_id, CAST(streak AS INT) AS streak, goal_id FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY streak DESC, goal_id) rn FROM s) WHERE rn = 1
"""

STREAK_HISTOGRAMS_SQL = f"""
WITH streaks AS ({MAX_GOAL_STREAK_SQL}),
acts AS (
  SELECT 'following' AS feature, follower_id AS user_id, count(*) AS v FROM follow_edges GROUP BY 2
  UNION ALL SELECT 'likes', user_id, count(*) FROM post_likes GROUP BY 2
  UNION ALL SELECT 'comments', user_id, count(*) FROM social_log WHERE kind = 'comment' GROUP BY 2
  UNION ALL SELECT 'posts', owner_id, count(*) FROM posts GROUP BY 2),
rows AS (SELECT 'all' AS feature, user_id, 0 AS v FROM streaks
         UNION ALL SELECT a.feature, a.user_id, a.v FROM acts a JOIN streaks s USING (user_id) WHERE a.v > 0)
SELECT r.feature, s.streak, CAST(r.v AS BIGINT) AS value, count(*) AS users
FROM rows r JOIN streaks s USING (user_id) GROUP BY 1, 2, 3
"""

GENDER_GOAL_RECS_SQL = f"""
WITH gg AS ({GENDER_GOALS_SQL}),
u AS (SELECT user_id, lower(trim(gender)) AS g FROM accounts WHERE user_id >= 1075 AND gender IS NOT NULL),
m AS (SELECT DISTINCT user_id, goal_id FROM goal_log WHERE action = 'join')
SELECT u.user_id, gg.goal_id, gg.gender FROM u JOIN gg ON gg.gender = u.g
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = u.user_id AND m.goal_id = gg.goal_id)
"""
