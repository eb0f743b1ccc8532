"""Jobs over the follow graph: who-to-follow lists, profiles, components and
PageRank. Each job reads the tables under ``root`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.common import (active_users, age_at, distinct_follows, is_real, local_date,
                                         local_instant)
from pulsegraph.functions.state import input_state
from pulsegraph.operators import social
from pulsegraph.sources import logs
from pulsegraph.sources.published import PublishedTable
from pulsegraph.sources.sinks import publish
from pulsegraph.sources.tables import Tables

ACTIVE_SINCE = "2025-06-01"
AS_OF = "2025-07-01"


def _inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t, distinct_follows(t.follow_edges), active_users(t.login_log, ACTIVE_SINCE)


def similar_users(spark: SparkSession, root: str) -> DataFrame:
    """Active leaders sharing the most followers, 200 per leader."""
    _, follows, active = _inputs(spark, root)
    return social.similar_users(follows, active, k=200)


def also_followed_recs(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    """Who-to-follow from leaders followed together, minus disliked users, published as one
    list per user."""
    t, follows, active = _inputs(spark, root)
    dislikes = logs.feedback_dislikes(t.app_log_lines)
    recs = social.also_followed(follows, active, dislikes)
    return publish(recs, "user_id", ["score", "candidate_id"], publish_to, input_state(spark, "published_also_followed", root))


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of users who follow each other."""
    return social.mutual_follows(Tables(spark, root).follow_edges)


def mutual_components(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Connected components of the mutual-follow graph."""
    return social.mutual_components(Tables(spark, root).follow_edges, run_id)


def component_candidates(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Users followed by members of the user's mutual-follow component."""
    t, follows, active = _inputs(spark, root)
    comps = social.mutual_components(t.follow_edges, run_id)
    dislikes = logs.feedback_dislikes(t.app_log_lines)
    return social.component_candidates(follows, comps, active, dislikes)


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gender, city, age, follow ratio and top three tags per real account."""
    t = Tables(spark, root)
    return social.user_profile(t.accounts, t.follow_edges, t.posts, AS_OF)


def user_ages(spark: SparkSession, root: str, day: str = AS_OF, malformed: int = -1) -> DataFrame:
    """Age of every real account on ``day``; ``malformed`` where the birthday can't be read."""
    real = Tables(spark, root).accounts.where(is_real("user_id"))
    return real.select("user_id", age_at("birthday", day, malformed).alias("age"))


def followee_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean age, ratio and common tags of each user's followees by gender."""
    t = Tables(spark, root)
    prof = social.user_profile(t.accounts, t.follow_edges, t.posts, AS_OF)
    return social.followee_profile(t.follow_edges, prof)


def rerank_user_recs(spark: SparkSession, root: str, run_id: str | None = None,
                     publish_to: str | None = None) -> DataFrame:
    """Both who-to-follow lists re-ranked by closeness to the user's followees, published as
    one list per user."""
    t, follows, active = _inputs(spark, root)
    dislikes = logs.feedback_dislikes(t.app_log_lines)
    also = social.also_followed(follows, active, dislikes)
    comps = social.mutual_components(t.follow_edges, run_id)
    comp = social.component_candidates(follows, comps, active, dislikes)
    cands = also.select("user_id", "candidate_id").unionByName(comp.select("user_id", "candidate_id"))
    prof = social.user_profile(t.accounts, t.follow_edges, t.posts, AS_OF)
    fprof = social.followee_profile(t.follow_edges, prof)
    out = social.rerank_users(cands, prof, fprof)
    return publish(out, "user_id", ["distance", "candidate_id"], publish_to, input_state(spark, "published_reranked", root),
                   ascending=True)


def follower_pagerank(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Unnormalised PageRank over follow edges."""
    return social.pagerank(Tables(spark, root).follow_edges, tol=1e-4, reset=0.15, run_id=run_id)


def published_rec_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published who-to-follow suggestions of the user, of someone already followed
    and of someone disliked."""
    t = Tables(spark, root)
    feedback, _ = logs.feedback_events(t.app_log_lines)
    return social.published_rec_audit(t.published_recs, t.follow_edges, logs.dated_dislikes(feedback))


def join_published_recs(spark: SparkSession, root: str, attribute: str = "gender") -> DataFrame:
    """Published who-to-follow lists with an attribute of their user."""
    t = Tables(spark, root)
    return social.join_published_recs(t.published_recs, t.accounts, attribute)


def prune_published_versions(spark: SparkSession, root: str, keep_days: int = 7) -> DataFrame:
    """Publish the who-to-follow lists day by day, each day as a new version of one table with all
    lists so far, and remove versions from more than ``keep_days`` days before. Returns the
    versions that are left: ``day``, ``lists`` in it, and those ``added`` that day."""
    lists = Tables(spark, root).published_recs.withColumn("day", local_date("published_at"))
    days = [r.day for r in lists.select("day").distinct().orderBy("day").collect()]
    table = PublishedTable(spark, "who_to_follow")
    for day in days:
        table.publish(day, lists.where(F.col("day") == F.lit(day)), "user_id")
        table.prune(day - dt.timedelta(days=keep_days))
    return table.summary()


REC_CUTOFF = "2025-06-01"


def _published_follow_recs(t: Tables):
    """Recommendations as published before the cut-off (the also-followed list
    over the graph as it stood, every leader eligible) to the users who followed
    someone after it, and these follows."""
    before = t.follow_edges.where(F.col("followed_at") < F.lit(local_instant(REC_CUTOFF)))
    follows = distinct_follows(before)
    leaders = follows.select(F.col("leader_id").alias("user_id")).distinct()
    no_dislikes = follows.sparkSession.createDataFrame([], "user_id bigint, candidate_id bigint")
    after = (t.follow_edges.where(F.col("followed_at") >= F.lit(local_instant(REC_CUTOFF)))
             .select(F.col("follower_id").alias("user_id"), F.col("leader_id").alias("item_id")))
    recs = social.also_followed(follows, leaders, no_dislikes, max_followers=1 << 40, min_common=1,
                                users=after.select("user_id").distinct())
    return recs.select("user_id", F.col("candidate_id").alias("item_id")), after


def rec_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of the who-to-follow list published before 2025-06-01 that each
    user went on to follow."""
    recs, after = _published_follow_recs(Tables(spark, root))
    return social.rec_hit_rate(recs, after)


def rec_hit_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Users by recommendation hits, by distinct users followed since, and by
    gender and hits."""
    t = Tables(spark, root)
    recs, after = _published_follow_recs(t)
    rate = social.rec_hit_rate(recs, after)
    return social.rec_hit_histograms(rate, after, t.accounts)


# Reference SQL (DuckDB) over views named like the tables.
_DISLIKES_SQL = """fb AS (SELECT try_cast(json_extract_string(line, '$.id') AS BIGINT) AS user_id,
              json_extract_string(line, '$.action') AS action,
              CAST(json_extract(line, '$.candidates') AS VARCHAR[]) AS candidates
       FROM app_log_lines WHERE source = 'feedback' AND json_valid(line)),
dis AS (SELECT DISTINCT user_id, CAST(trim(piece) AS BIGINT) AS candidate_id
        FROM (SELECT user_id, unnest(string_split(c, ',')) AS piece
              FROM (SELECT user_id, unnest(candidates) AS c FROM fb
                    WHERE action = 'dislike' AND candidates IS NOT NULL))
        WHERE regexp_full_match(trim(piece), '[0-9]+') AND user_id IS NOT NULL)"""

_ACTIVE_FOLLOWS_SQL = """
active AS (SELECT DISTINCT uid AS user_id FROM login_log
           WHERE login_time >= 1748707200000 AND uid >= 1075),
fl AS (SELECT DISTINCT leader_id, follower_id FROM follow_edges WHERE leader_id <> follower_id)
"""

SIMILAR_USERS_SQL = f"""
WITH {_ACTIVE_FOLLOWS_SQL},
e AS (SELECT * FROM fl WHERE leader_id IN (SELECT user_id FROM active)),
p AS (SELECT x.leader_id AS a, y.leader_id AS b, count(*) AS common
      FROM e x JOIN e y ON x.follower_id = y.follower_id AND x.leader_id <> y.leader_id
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY common DESC, b) AS rn FROM p)
SELECT a AS user_id, b AS similar_id, common FROM r WHERE rn <= 200
"""

PUBLISHED_REC_AUDIT_SQL = """
WITH r AS (SELECT user_id, published_at, unnest(candidates) AS candidate_id, generate_subscripts(candidates, 1) AS i FROM published_recs),
s AS (SELECT user_id, candidate_id, published_at, min(i) AS position FROM r WHERE candidate_id IS NOT NULL GROUP BY ALL),
fb AS (SELECT logged_at, try_cast(json_extract_string(line, '$.id') AS BIGINT) AS user_id, CAST(json_extract(line, '$.candidates') AS VARCHAR[]) AS c
       FROM app_log_lines WHERE source = 'feedback' AND json_valid(line) AND json_extract_string(line, '$.action') = 'dislike'),
dis AS (SELECT logged_at, user_id, trim(unnest(string_split(c, ','))) AS piece FROM (SELECT logged_at, user_id, unnest(c) AS c FROM fb))
SELECT user_id, candidate_id, 'self' AS reason, CAST(position AS INT) AS position FROM s WHERE user_id = candidate_id
UNION ALL SELECT user_id, candidate_id, 'followed', position FROM s
  WHERE EXISTS (SELECT 1 FROM follow_edges f WHERE f.follower_id = s.user_id AND f.leader_id = s.candidate_id AND f.followed_at < s.published_at)
UNION ALL SELECT user_id, candidate_id, 'disliked', position FROM s
  WHERE EXISTS (SELECT 1 FROM dis d WHERE d.user_id = s.user_id AND d.piece = CAST(s.candidate_id AS VARCHAR) AND d.logged_at < s.published_at)
"""

JOIN_PUBLISHED_RECS_SQL = """
SELECT user_id, candidates, gender FROM published_recs JOIN accounts USING (user_id)
"""

PRUNE_PUBLISHED_VERSIONS_SQL = """
WITH p AS (SELECT CAST(published_at + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS added FROM published_recs GROUP BY 1)
SELECT day, CAST(sum(added) OVER (ORDER BY day) AS BIGINT) AS lists, added FROM p
QUALIFY day >= max(day) OVER () - 7
"""

ALSO_FOLLOWED_RECS_SQL = f"""
WITH {_ACTIVE_FOLLOWS_SQL},
{_DISLIKES_SQL},
nf AS (SELECT leader_id, count(*) AS n FROM fl GROUP BY 1),
ld AS (SELECT user_id FROM active WHERE user_id IN (SELECT leader_id FROM nf WHERE n <= 500)),
e AS (SELECT * FROM fl WHERE leader_id IN (SELECT user_id FROM ld)),
p AS (SELECT x.leader_id AS a, y.leader_id AS b, count(*) AS common
      FROM e x JOIN e y ON x.follower_id = y.follower_id AND x.leader_id <> y.leader_id
      GROUP BY 1, 2 HAVING count(*) >= 5),
pk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY common DESC, b) AS rn FROM p)
       WHERE rn <= 200),
c AS (SELECT f.follower_id AS user_id, pk.b AS candidate_id, max(pk.common) AS score
      FROM fl f JOIN pk ON f.leader_id = pk.a WHERE f.follower_id >= 1075 GROUP BY 1, 2),
c2 AS (SELECT * FROM c WHERE user_id <> candidate_id
       AND NOT EXISTS (SELECT 1 FROM fl WHERE fl.follower_id = c.user_id AND fl.leader_id = c.candidate_id)
       AND NOT EXISTS (SELECT 1 FROM dis WHERE dis.user_id = c.user_id AND dis.candidate_id = c.candidate_id))
SELECT user_id, candidate_id, score FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id) AS rn FROM c2)
WHERE rn <= 200
"""

MUTUAL_FOLLOWS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, leader_id AS b FROM follow_edges WHERE follower_id <> leader_id)
SELECT a, b FROM e WHERE EXISTS (SELECT 1 FROM e r WHERE r.a = e.b AND r.b = e.a)
"""

MUTUAL_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT follower_id AS a, leader_id AS b FROM follow_edges x
  WHERE follower_id <> leader_id AND EXISTS
    (SELECT 1 FROM follow_edges y WHERE y.follower_id = x.leader_id AND y.leader_id = x.follower_id)),
reach(v, w) USING KEY (v, w) AS (
  SELECT a, a FROM e
  UNION
  SELECT reach.v, e.b FROM reach JOIN e ON reach.w = e.a)
SELECT v AS user_id, min(w) AS component FROM reach GROUP BY v
"""

USER_PROFILE_SQL = """
WITH fl AS (SELECT DISTINCT leader_id, follower_id FROM follow_edges),
ning AS (SELECT follower_id AS user_id, count(*) AS n FROM fl GROUP BY 1),
ners AS (SELECT leader_id AS user_id, count(*) AS n FROM fl GROUP BY 1),
uses AS (SELECT owner_id AS user_id, t AS tag_id, count(*) AS n
         FROM (SELECT owner_id, unnest(tag_ids) AS t FROM posts WHERE owner_id >= 1075)
         WHERE t IS NOT NULL GROUP BY 1, 2),
top AS (SELECT user_id, list_sort(list(CAST(tag_id AS VARCHAR))) AS top_tags FROM
        (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, tag_id) AS rn FROM uses)
        WHERE rn <= 3 GROUP BY 1)
SELECT a.user_id,
       CASE WHEN lower(trim(a.gender)) IN ('f', 'm') THEN lower(trim(a.gender)) END AS gender,
       a.city,
       CASE WHEN regexp_full_match(a.birthday, '([0-9]{4})-([0-9]{2})-([0-9]{2})')
            THEN 2025 - CAST(substr(a.birthday, 1, strpos(a.birthday, '-') - 1) AS INT)
                 + CASE WHEN '07-01' > right(a.birthday, 5) THEN 1 ELSE 0 END
            ELSE -1 END AS age,
       CASE WHEN ning.n IS NOT NULL AND ners.n IS NOT NULL THEN (ning.n + 1.0) / (ners.n + 1.0) END AS ratio,
       coalesce(top.top_tags, []) AS top_tags
FROM accounts a LEFT JOIN ning USING (user_id) LEFT JOIN ners USING (user_id) LEFT JOIN top USING (user_id)
WHERE a.user_id >= 1075
"""

COMPONENT_CANDIDATES_SQL = f"""
WITH {_ACTIVE_FOLLOWS_SQL},
{_DISLIKES_SQL},
comp AS ({MUTUAL_COMPONENTS_SQL}),
nfollowing AS (SELECT follower_id, count(*) AS n FROM fl GROUP BY 1),
src AS (SELECT c.user_id, c.component FROM comp c JOIN nfollowing n ON n.follower_id = c.user_id WHERE n.n <= 5000),
cc AS (SELECT DISTINCT s.component, f.leader_id AS candidate_id FROM src s JOIN fl f ON f.follower_id = s.user_id
       WHERE f.leader_id IN (SELECT user_id FROM active)),
nfl AS (SELECT leader_id, count(*) AS followers FROM fl GROUP BY 1),
u AS (SELECT user_id, component FROM comp WHERE user_id >= 1075),
c AS (SELECT u.user_id, cc.candidate_id, nfl.followers
      FROM u JOIN cc USING (component) JOIN nfl ON nfl.leader_id = cc.candidate_id
      WHERE cc.candidate_id <> u.user_id
        AND NOT EXISTS (SELECT 1 FROM fl WHERE fl.follower_id = u.user_id AND fl.leader_id = cc.candidate_id)
        AND NOT EXISTS (SELECT 1 FROM dis WHERE dis.user_id = u.user_id AND dis.candidate_id = cc.candidate_id))
SELECT user_id, candidate_id, followers FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY followers DESC, candidate_id) AS rn FROM c)
WHERE rn <= 200
"""

USER_AGES_SQL = """
SELECT user_id, CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN 2025 - CAST(left(birthday, 4) AS INT) + CASE WHEN '07-01' > right(birthday, 5) THEN 1 ELSE 0 END
                     ELSE -1 END AS age
FROM accounts WHERE user_id >= 1075
"""

FOLLOWEE_PROFILE_SQL = f"""
WITH prof AS ({USER_PROFILE_SQL}),
f AS (SELECT DISTINCT follower_id AS user_id, leader_id AS followee FROM follow_edges WHERE follower_id >= 1075),
j AS (SELECT f.user_id, p.gender AS g, p.age, p.ratio, p.top_tags
      FROM f JOIN prof p ON p.user_id = f.followee WHERE p.gender IS NOT NULL),
means AS (SELECT user_id, g, coalesce(avg(CASE WHEN age <> -1 THEN age END), 0.0) AS mean_age,
                 coalesce(avg(ratio), 0.0) AS mean_ratio
          FROM j GROUP BY 1, 2),
tc AS (SELECT user_id, g, tag, count(*) AS n FROM (SELECT user_id, g, unnest(top_tags) AS tag FROM j) GROUP BY 1, 2, 3),
top AS (SELECT user_id, g, list(tag ORDER BY n DESC, tag) AS tags FROM
          (SELECT *, row_number() OVER (PARTITION BY user_id, g ORDER BY n DESC, tag) AS rn FROM tc)
        WHERE rn <= 5 GROUP BY 1, 2)
SELECT m.user_id, m.g AS followee_gender, m.mean_age, m.mean_ratio, coalesce(t.tags, []::VARCHAR[]) AS tags
FROM means m LEFT JOIN top t USING (user_id, g)
"""

RERANK_USER_RECS_SQL = f"""
WITH af AS ({ALSO_FOLLOWED_RECS_SQL}),
cc AS ({COMPONENT_CANDIDATES_SQL}),
prof AS ({USER_PROFILE_SQL}),
fp AS ({FOLLOWEE_PROFILE_SQL}),
cand AS (SELECT user_id, candidate_id FROM af UNION SELECT user_id, candidate_id FROM cc),
j AS (SELECT c.user_id, c.candidate_id, me.gender AS ug, fp.mean_age, fp.mean_ratio, fp.tags AS ptags,
             cp.gender AS cg, cp.age AS cage, cp.ratio AS cratio, cp.top_tags AS ctags
      FROM cand c JOIN prof me ON me.user_id = c.user_id AND me.gender IS NOT NULL
      JOIN fp ON fp.user_id = c.user_id AND fp.followee_gender = me.gender
      LEFT JOIN prof cp ON cp.user_id = c.candidate_id),
d AS (SELECT user_id, candidate_id,
             0.1 * abs(CASE WHEN cage IS NULL OR cage = -1 THEN 22 ELSE cage END - mean_age)
             + 0.5 * abs(coalesce(cratio, 0.0) - mean_ratio) + 5
             - len(list_intersect(coalesce(ctags, []::VARCHAR[]), ptags))
             + CASE WHEN ug = 'm' AND cg = 'm' THEN 10.0 ELSE 0.0 END AS distance
      FROM j)
SELECT user_id, candidate_id, distance FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, candidate_id) AS rn FROM d)
WHERE rn <= 100
"""
