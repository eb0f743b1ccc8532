"""Jobs that recommend posts and score trending posts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.common import (active_users, distinct_follows, is_real,
                                         memberships, ts_lit, utc_instant)
from pulsegraph.functions.state import SnapshotStore, checkpoint_root, input_state
from pulsegraph.operators import posts as P
from pulsegraph.operators import factors, social, tags
from pulsegraph.plans import social as social_plans
from pulsegraph.sources.sinks import publish, upsert_keyed
from pulsegraph.sources.tables import Tables

ACTIVE_SINCE = "2025-06-01"
HOT_POST_ID = 1_000_000_000_000
TRENDING_END = "2025-06-30"


def followee_liked_posts(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    """Posts liked by a few of an active user's followees, with one liking
    followee as the reason, published as one list per user."""
    t = Tables(spark, root)
    follows = (t.follow_edges.where(is_real("leader_id") & is_real("follower_id"))
               .select("leader_id", "follower_id").distinct())
    likes = t.post_likes.where(is_real("user_id")).select("user_id", "post_id").distinct()
    out = P.followee_liked_posts(follows, likes, t.posts, active_users(t.login_log, ACTIVE_SINCE))
    return publish(out, "user_id", ["likes", "post_id"], publish_to, input_state(spark, "published_followee_liked", root))


def same_goal_posts(spark: SparkSession, root: str) -> DataFrame:
    """Best posts of unfollowed active peers in the same goals."""
    t = Tables(spark, root)
    return P.same_goal_posts(memberships(t.goal_log), t.posts, t.post_likes,
                             t.follow_edges.select("leader_id", "follower_id").distinct(),
                             active_users(t.login_log, ACTIVE_SINCE))


def _active_positions(t: Tables) -> DataFrame:
    active = active_users(t.login_log, ACTIVE_SINCE)
    return (t.accounts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("user_id", "lat", "lon").join(active, "user_id", "left_semi"))


def nearby_users(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of active users within 10 km in the same 0.1-degree cell."""
    return P.nearby_users(_active_positions(Tables(spark, root)))


def nearby_posts(spark: SparkSession, root: str) -> DataFrame:
    """Card posts liked by unfollowed nearby users."""
    t = Tables(spark, root)
    return P.nearby_posts(_active_positions(t), t.posts, t.post_likes,
                          t.follow_edges.select("leader_id", "follower_id").distinct())


def _similar(t: Tables) -> DataFrame:
    return social.similar_users(distinct_follows(t.follow_edges), active_users(t.login_log, ACTIVE_SINCE))


def similar_user_posts(spark: SparkSession, root: str) -> DataFrame:
    """Card posts of similar users with 5 to 50 likes."""
    t = Tables(spark, root)
    return P.similar_user_posts(_similar(t), t.posts, t.post_likes)


def peer_liked_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts liked by the user's similar users and not by the user."""
    t = Tables(spark, root)
    return P.peer_liked_posts(_similar(t), t.post_likes)


def similar_tag_posts(spark: SparkSession, root: str) -> DataFrame:
    """Card posts carrying a tag similar to each tag."""
    t = Tables(spark, root)
    sim = tags.similar_tags_from_tables(t.posts, t.topics)
    return P.similar_tag_posts(sim, t.posts, t.post_likes)


def home_feed(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    """The four personal post lists merged into one feed per user, published in place of the user's
    earlier feed."""
    t = Tables(spark, root)
    jobs = (followee_liked_posts, same_goal_posts, nearby_posts, similar_user_posts)
    feed = P.home_feed({job.__name__: job(spark, root) for job in jobs}, t.posts, t.post_likes)
    return publish(feed, "user_id", ["place"], publish_to, input_state(spark, "published_home_feed", root), ascending=True)


def gender_hot_posts(spark: SparkSession, root: str) -> DataFrame:
    """Cold-start lists of most liked card posts by owner gender."""
    t = Tables(spark, root)
    return P.gender_hot_posts(t.accounts, t.posts, t.post_likes)


def tag_good_posts(spark: SparkSession, root: str) -> DataFrame:
    """Liked card posts of each hot tag, ranks 11 to 60."""
    t = Tables(spark, root)
    return P.tag_good_posts(t.posts, t.post_likes)


def _trending_counts(t: Tables, end_day: str) -> DataFrame:
    p, lk = P.trending_window(t.posts, t.post_likes, end_day)
    return P.class_counts(p, lk, t.follow_edges.select("leader_id", "follower_id").distinct())


def hot_post_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trending score per owner over the 12 hours before 2025-06-30 UTC.

    The trending list, the per-category list and the like high-water state are
    written under ``out`` (default: the shared state folder), a snapshot per run
    day. The high-water state continues from that of the newest earlier day.
    """
    t = Tables(spark, root)
    out = out or input_state(spark, "trending_posts", root)
    counts = _trending_counts(t, TRENDING_END)
    scores = SnapshotStore(spark, f"{out}/trending").write(TRENDING_END, P.hot_post_scores(counts, decay=8.0))
    SnapshotStore(spark, f"{out}/by_category").write(TRENDING_END, P.hot_posts_by_category(scores, t.posts, t.topics))
    water = SnapshotStore(spark, f"{out}/high_water")
    before = water.latest_before(TRENDING_END)
    water.write(TRENDING_END, P.like_high_water_step(water.read(before) if before else None, P.class_maxima(counts)))
    return scores


def hot_posts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Trending posts rolled up to parent categories."""
    t = Tables(spark, root)
    scores = P.hot_post_scores(_trending_counts(t, TRENDING_END), decay=8.0)
    return P.hot_posts_by_category(scores, t.posts, t.topics)


def _days(start: str, end: str) -> list[str]:
    d, stop = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    while d <= stop:
        out.append(d.isoformat())
        d += dt.timedelta(days=1)
    return out


def daily_class_maxima(t: Tables, start: str, end: str, hours: int = 12) -> DataFrame:
    """Per-run (owner, class) maxima for every daily run from ``start`` to
    ``end``, computed in one pass: a like or post belongs to the run of the
    UTC midnight it precedes by less than ``hours``."""
    first, last = utc_instant(start, -hours), utc_instant(end)

    def run_day(c):
        # From epoch values, so that the session's time zone does not matter.
        return F.date_from_unix_date(F.floor((F.unix_seconds(c) + hours * 3600) / 86_400).cast("int"))

    def in_window(c):
        h = F.floor(F.pmod(F.unix_seconds(c), F.lit(86_400)) / 3600)
        return (c >= ts_lit(first)) & (c < ts_lit(last)) & (h >= 24 - hours)

    p = t.posts.where(in_window(F.col("created_at"))).withColumn("run", run_day(F.col("created_at")))
    lk = t.post_likes.where(in_window(F.col("liked_at"))).withColumn("run", run_day(F.col("liked_at")))
    follows = t.follow_edges.select("leader_id", "follower_id").distinct()
    tiers = P.owner_tiers(follows)
    cards = P.card_posts(p).select("post_id", "owner_id", "run").join(tiers.select("owner_id"), "owner_id")
    fol = follows.select(F.col("leader_id").alias("owner_id"), F.col("follower_id").alias("user_id"),
                         F.lit(True).alias("is_f"))
    counts = (lk.select("user_id", "post_id", "run").join(cards, ["post_id", "run"])
              .join(fol, ["owner_id", "user_id"], "left")
              .groupBy("run", "owner_id", "post_id")
              .agg(F.count(F.when(F.col("is_f").isNotNull(), 1)).alias("n_f"),
                   F.count(F.when(F.col("is_f").isNull(), 1)).alias("n_o")))
    f = counts.where(F.col("n_f") >= 1).groupBy("run", "owner_id").agg(F.max("n_f").alias("m")) \
        .withColumn("class", F.lit("F"))
    o = counts.where(F.col("n_o") >= 1).groupBy("run", "owner_id").agg(F.max("n_o").alias("m")) \
        .withColumn("class", F.lit("N"))
    return f.unionByName(o)


def run_like_high_water(spark: SparkSession, root: str, state_dir: str,
                        start: str = "2025-06-01", end: str = "2025-06-30") -> DataFrame:
    """Run the daily high-water job for each day in order, one snapshot per
    day under ``state_dir``, from the newest state before ``start``. Days already
    written are skipped, so a stopped backfill resumes where it failed."""
    t = Tables(spark, root)
    store = SnapshotStore(spark, state_dir)
    maxima = daily_class_maxima(t, start, end).cache()
    done = set(store.keys())
    before = store.latest_before(start)
    state = store.read(before) if before else None
    for day in _days(start, end):
        if day in done:
            state = store.read(day)
            continue
        run = maxima.where(F.col("run") == F.lit(day).cast("date")).select("owner_id", "class", "m")
        state = store.write(day, P.like_high_water_step(state, run))
    maxima.unpersist()
    return state


def like_high_water(spark: SparkSession, root: str, state_dir: str | None = None,
                    start: str = "2025-06-01", end: str = "2025-06-30") -> DataFrame:
    """Highest per-owner, per-class like count after the daily runs from
    ``start`` to ``end``.

    Reads the newest state before ``start`` and writes the state of ``end``
    under ``state_dir`` (default: the shared state folder). Folding the daily
    step ``greatest(run max, stored or 3)`` over several days equals one step
    over the maxima of all of them, so the backfill is one aggregate;
    ``run_like_high_water`` keeps a snapshot of every day.
    """
    t = Tables(spark, root)
    store = SnapshotStore(spark, state_dir or input_state(spark, "like_high_water", root))
    before = store.latest_before(start)
    maxima = daily_class_maxima(t, start, end).groupBy("owner_id", "class").agg(F.max("m").alias("m"))
    return store.write(end, P.like_high_water_step(store.read(before) if before else None, maxima))


def als_training_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genuine likes between gendered users on popular posts."""
    t = Tables(spark, root)
    return P.als_training_ratings(t.post_likes, t.posts, t.accounts)


def als_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Popular posts carrying a tag the user has used."""
    t = Tables(spark, root)
    return P.als_candidates(t.post_likes, t.posts)


def als_post_recs(spark: SparkSession, root: str) -> DataFrame:
    """ALS post recommendations scored on tag-matched candidates."""
    t = Tables(spark, root)
    # The ratings feed two id indexes and the fit, so they are materialised
    # once in the checkpoint folder.
    checkpoint_root(spark)
    ratings = P.als_training_ratings(t.post_likes, t.posts, t.accounts).checkpoint()
    return P.als_post_recs(ratings, t.post_likes, t.posts)


def post_recs_vs_popular(spark: SparkSession, root: str) -> DataFrame:
    """Likes held back from training that learned and popular lists of 20 posts contain."""
    t = Tables(spark, root)
    return factors.post_recs_vs_popular(P.als_training_ratings(t.post_likes, t.posts, t.accounts))


def post_like_counts(spark: SparkSession, root: str) -> DataFrame:
    """Like rows for the 1,000 lowest liked post ids and the hot post."""
    t = Tables(spark, root)
    liked = t.post_likes.select("post_id").distinct()
    listed = liked.orderBy("post_id").limit(1000).unionByName(
        spark.range(1).select(F.lit(HOT_POST_ID).cast("bigint").alias("post_id")))
    return P.post_like_counts(t.post_likes, listed.distinct())


def approx_post_likers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct likers per post and local day."""
    return P.approx_post_likers(Tables(spark, root).post_likes)


def publish_post_recs_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Two publishing runs of followee-liked post lists into a keyed table.

    Run 1 sees likes before 2025-04-01, run 2 all likes; run 2 replaces the
    rows of the users it produced. Snapshots go to ``target`` (default: the
    shared state folder) as ``run=1`` and ``run=2``.
    """
    t = Tables(spark, root)
    follows = t.follow_edges.select("leader_id", "follower_id").distinct()
    cut = F.col("liked_at") < ts_lit(utc_instant("2025-04-01"))
    run1 = P.pack_post_lists(P.followee_like_lists(follows, t.post_likes.where(cut)), 1)
    run2 = P.pack_post_lists(P.followee_like_lists(follows, t.post_likes), 2)
    store = SnapshotStore(spark, target or f"{checkpoint_root(spark)}/post_recs/{uuid.uuid4().hex}")
    first = store.write("1", run1)
    return store.write("2", upsert_keyed(first, run2, "user_id"))


# Reference SQL (DuckDB) over views named like the tables.
_ACTIVE = """active AS (SELECT DISTINCT uid AS user_id FROM login_log
           WHERE login_time >= 1748707200000 AND uid >= 1075)"""

GENDER_HOT_POSTS_SQL = """
WITH c AS (SELECT p.post_id, p.owner_id, count(*) AS likes,
                  CASE WHEN lower(trim(a.gender)) = 'f' THEN 0 ELSE 1 END AS segment
           FROM posts p JOIN post_likes l ON l.post_id = p.post_id AND l.user_id >= 1075
           LEFT JOIN accounts a ON a.user_id = p.owner_id
           WHERE p.type = 'card' GROUP BY p.post_id, p.owner_id, a.gender),
s0 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY likes DESC, post_id) rn
                      FROM c WHERE segment = 0) WHERE rn = 1),
pool AS (SELECT segment, post_id, likes FROM s0 UNION ALL SELECT segment, post_id, likes FROM c WHERE segment = 1)
SELECT segment, post_id, likes FROM
  (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY likes DESC, post_id) rn FROM pool) WHERE rn <= 200
"""

NEARBY_USERS_SQL = f"""
WITH {_ACTIVE},
pos AS (SELECT user_id, lat, lon, CAST(trunc(lat * 10) AS BIGINT) cx, CAST(trunc(lon * 10) AS BIGINT) cy
        FROM accounts WHERE lat IS NOT NULL AND lon IS NOT NULL AND user_id IN (SELECT user_id FROM active)),
pr AS (SELECT a.user_id, b.user_id AS neighbour_id,
              CAST(round(degrees(acos(greatest(-1.0, least(1.0,
                sin(radians(a.lat)) * sin(radians(b.lat))
                + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon) - radians(b.lon))))))
                * 60 * 1.1515 * 1609.344) AS BIGINT) AS metres
       FROM pos a JOIN pos b ON a.cx = b.cx AND a.cy = b.cy AND a.user_id <> b.user_id)
SELECT * FROM pr WHERE metres < 10000
"""

HOT_POST_SCORES_SQL = """
WITH fl AS (SELECT DISTINCT leader_id, follower_id FROM follow_edges),
tier AS (SELECT leader_id AS owner_id, CASE WHEN count(*) >= 500 THEN 'H' WHEN count(*) >= 100 THEN 'M' ELSE 'L' END AS tier
         FROM fl GROUP BY 1),
p AS (SELECT post_id, owner_id FROM posts WHERE type = 'card'
      AND created_at >= TIMESTAMPTZ '2025-06-29 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 00:00:00+00'),
l AS (SELECT user_id, post_id FROM post_likes
      WHERE liked_at >= TIMESTAMPTZ '2025-06-29 12:00:00+00' AND liked_at < TIMESTAMPTZ '2025-06-30 00:00:00+00'),
c AS (SELECT p.owner_id, t.tier, p.post_id,
             count(*) FILTER (WHERE fl.follower_id IS NOT NULL) AS nf,
             count(*) FILTER (WHERE fl.follower_id IS NULL) AS no
      FROM l JOIN p USING (post_id) JOIN tier t ON t.owner_id = p.owner_id
      LEFT JOIN fl ON fl.leader_id = p.owner_id AND fl.follower_id = l.user_id
      GROUP BY 1, 2, 3),
s AS (SELECT *, (CASE WHEN nf >= 1 THEN (nf + 1) * ln((nf + 1) / 3.0) ELSE 0 END)
              + (CASE WHEN no >= 1 THEN (no + 1) * ln((no + 1) / 3.0) ELSE 0 END) AS score FROM c)
SELECT owner_id, tier, post_id, score, score * exp(-ln(2) * 8 / 8) AS decayed FROM
  (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY score DESC, post_id) rn FROM s) WHERE rn = 1
"""

ALS_CANDIDATES_SQL = """
WITH real AS (SELECT DISTINCT user_id, post_id FROM post_likes WHERE user_id >= 1075),
popular AS (SELECT post_id FROM real GROUP BY post_id HAVING count(*) >= 5),
post_tags AS (SELECT DISTINCT post_id, owner_id, t.tag_id
              FROM posts, unnest(tag_ids) AS t(tag_id) WHERE t.tag_id IS NOT NULL),
user_tags AS (SELECT DISTINCT owner_id AS user_id, tag_id FROM post_tags
              WHERE owner_id IN (SELECT DISTINCT user_id FROM post_likes))
SELECT DISTINCT u.user_id, p.post_id
FROM user_tags u JOIN post_tags p ON p.tag_id = u.tag_id
WHERE p.post_id IN (SELECT post_id FROM popular)
"""

ALS_TRAINING_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT user_id, post_id FROM post_likes WHERE user_id >= 1075),
pop AS (SELECT post_id FROM r GROUP BY 1 HAVING count(*) >= 5),
g AS (SELECT user_id FROM accounts WHERE lower(trim(gender)) IN ('f', 'm'))
SELECT r.user_id, r.post_id, 1.0 AS rating FROM r JOIN posts p USING (post_id)
WHERE r.post_id IN (SELECT post_id FROM pop) AND r.user_id IN (SELECT user_id FROM g)
  AND p.owner_id IN (SELECT user_id FROM g) AND p.owner_id <> r.user_id
"""

POST_LIKE_COUNTS_SQL = """
WITH listed AS (SELECT post_id FROM (SELECT DISTINCT post_id FROM post_likes ORDER BY post_id LIMIT 1000)
                UNION SELECT 1000000000000)
SELECT post_id, count(*) AS likes FROM post_likes WHERE post_id IN (SELECT post_id FROM listed) GROUP BY 1
"""

TAG_GOOD_POSTS_SQL = """
WITH pt AS (SELECT DISTINCT post_id, type, unnest(tag_ids) AS tag_id FROM posts),
hot AS (SELECT tag_id FROM pt WHERE tag_id IS NOT NULL GROUP BY 1 HAVING count(*) > 100),
lc AS (SELECT post_id, count(*) AS likes FROM post_likes GROUP BY 1),
r AS (SELECT pt.tag_id, pt.post_id, lc.likes,
             row_number() OVER (PARTITION BY pt.tag_id ORDER BY lc.likes DESC, pt.post_id) AS rank
      FROM pt JOIN hot USING (tag_id) JOIN lc USING (post_id) WHERE pt.type = 'card')
SELECT tag_id, post_id, CAST(rank AS INT) AS rank, likes FROM r WHERE rank BETWEEN 11 AND 60
"""

LIKE_HIGH_WATER_SQL = """
WITH fl AS (SELECT DISTINCT leader_id, follower_id FROM follow_edges),
owners AS (SELECT DISTINCT leader_id AS owner_id FROM fl),
p AS (SELECT post_id, owner_id, CAST(created_at + INTERVAL 12 HOUR AS DATE) AS run FROM posts
      WHERE type = 'card' AND hour(created_at) >= 12
        AND created_at >= TIMESTAMPTZ '2025-05-31 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-30 00:00:00+00'),
l AS (SELECT user_id, post_id, CAST(liked_at + INTERVAL 12 HOUR AS DATE) AS run FROM post_likes
      WHERE hour(liked_at) >= 12
        AND liked_at >= TIMESTAMPTZ '2025-05-31 12:00:00+00' AND liked_at < TIMESTAMPTZ '2025-06-30 00:00:00+00'),
c AS (SELECT p.run, p.owner_id, p.post_id,
             count(*) FILTER (WHERE fl.follower_id IS NOT NULL) AS nf,
             count(*) FILTER (WHERE fl.follower_id IS NULL) AS no
      FROM l JOIN p ON p.post_id = l.post_id AND p.run = l.run
      JOIN owners o ON o.owner_id = p.owner_id
      LEFT JOIN fl ON fl.leader_id = p.owner_id AND fl.follower_id = l.user_id GROUP BY 1, 2, 3)
SELECT owner_id, class, greatest(max(m), 3) AS max_likes FROM
  (SELECT owner_id, 'F' AS class, nf AS m FROM c WHERE nf >= 1
   UNION ALL SELECT owner_id, 'N', no FROM c WHERE no >= 1)
GROUP BY 1, 2
"""

SIMILAR_USER_POSTS_SQL = f"""
WITH sim AS ({social_plans.SIMILAR_USERS_SQL}),
counted AS (SELECT p.post_id, p.owner_id, count(*) AS likes
            FROM posts p JOIN post_likes l ON l.post_id = p.post_id
            WHERE p.type = 'card' GROUP BY p.post_id, p.owner_id HAVING count(*) BETWEEN 5 AND 50),
c AS (SELECT DISTINCT s.user_id, c.post_id, c.likes FROM sim s JOIN counted c ON c.owner_id = s.similar_id)
SELECT user_id, post_id, likes FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY likes DESC, post_id) AS rn FROM c) WHERE rn <= 100
"""

PEER_LIKED_POSTS_SQL = f"""
WITH sim AS ({social_plans.SIMILAR_USERS_SQL}),
liked AS (SELECT DISTINCT user_id, post_id FROM post_likes),
users AS (SELECT user_id FROM sim GROUP BY user_id HAVING count(*) >= 2
          INTERSECT SELECT user_id FROM liked),
c AS (SELECT DISTINCT s.user_id, l.post_id
      FROM sim s JOIN liked l ON l.user_id = s.similar_id
      WHERE s.user_id IN (SELECT user_id FROM users)
        AND NOT EXISTS (SELECT 1 FROM liked m WHERE m.user_id = s.user_id AND m.post_id = l.post_id))
SELECT user_id, post_id FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY post_id) AS rn FROM c) WHERE rn <= 100
"""

HOT_POSTS_BY_CATEGORY_SQL = f"""
WITH s AS ({HOT_POST_SCORES_SQL}),
tagged AS (SELECT DISTINCT p.post_id, t.tag_id FROM posts p, unnest(p.tag_ids) AS t(tag_id)),
rows AS (SELECT tp.parent_id, g.tag_id, s.post_id, s.owner_id, s.decayed
         FROM s JOIN tagged g ON g.post_id = s.post_id
         JOIN topics tp ON tp.topic_id = g.tag_id AND tp.kind = 'tag' AND tp.parent_id IS NOT NULL)
SELECT parent_id, tag_id, post_id, owner_id, decayed FROM
  (SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY decayed DESC, post_id, tag_id) AS rn FROM rows)
WHERE rn <= 200
"""

FOLLOWEE_LIKED_POSTS_SQL = f"""
WITH {_ACTIVE},
f AS (SELECT DISTINCT leader_id, follower_id FROM follow_edges WHERE leader_id >= 1075 AND follower_id >= 1075),
l AS (SELECT DISTINCT user_id, post_id FROM post_likes WHERE user_id >= 1075),
nf AS (SELECT leader_id AS owner_id, count(*) AS nf FROM f GROUP BY 1),
cand AS (SELECT f.follower_id AS user_id, l.post_id, count(*) AS nliking, min(f.leader_id) AS liker
         FROM f JOIN l ON l.user_id = f.leader_id
         WHERE f.follower_id IN (SELECT user_id FROM active) GROUP BY 1, 2),
e AS (SELECT c.*, p.owner_id FROM cand c JOIN posts p ON p.post_id = c.post_id JOIN nf ON nf.owner_id = p.owner_id
      WHERE c.nliking BETWEEN 1 AND 100 AND nf.nf BETWEEN 1 AND 1000
        AND NOT EXISTS (SELECT 1 FROM l m WHERE m.user_id = c.user_id AND m.post_id = c.post_id)
        AND NOT EXISTS (SELECT 1 FROM f g WHERE g.follower_id = c.user_id AND g.leader_id = p.owner_id)),
lk AS (SELECT post_id, count(*) AS likes FROM l GROUP BY 1)
SELECT user_id, post_id, likes, liker FROM
  (SELECT e.user_id, e.post_id, lk.likes, e.liker,
          row_number() OVER (PARTITION BY e.user_id ORDER BY lk.likes DESC, e.post_id) AS rn
   FROM e JOIN lk USING (post_id))
WHERE rn <= 100
"""

NEARBY_POSTS_SQL = f"""
WITH nb AS ({NEARBY_USERS_SQL}),
f AS (SELECT DISTINCT leader_id, follower_id FROM follow_edges),
c AS (SELECT DISTINCT nb.user_id, l.post_id
      FROM nb JOIN post_likes l ON l.user_id = nb.neighbour_id
      JOIN posts p ON p.post_id = l.post_id AND p.type = 'card'
      WHERE nb.user_id IN (SELECT follower_id FROM f)
        AND NOT EXISTS (SELECT 1 FROM f g WHERE g.follower_id = nb.user_id AND g.leader_id = nb.neighbour_id)),
lk AS (SELECT post_id, count(*) AS likes FROM post_likes GROUP BY 1)
SELECT user_id, post_id, likes FROM
  (SELECT c.user_id, c.post_id, lk.likes,
          row_number() OVER (PARTITION BY c.user_id ORDER BY lk.likes DESC, c.post_id) AS rn
   FROM c JOIN lk USING (post_id))
WHERE rn <= 100
"""

SAME_GOAL_POSTS_SQL = f"""
WITH {_ACTIVE},
am AS (SELECT DISTINCT user_id, goal_id FROM goal_log
       WHERE action = 'join' AND user_id IN (SELECT user_id FROM active)),
lc AS (SELECT post_id, count(*) AS likes FROM post_likes GROUP BY 1),
best AS (SELECT owner_id AS peer_id, post_id, likes FROM
           (SELECT p.owner_id, p.post_id, lc.likes,
                   row_number() OVER (PARTITION BY p.owner_id ORDER BY lc.likes DESC, p.post_id) AS rn
            FROM posts p JOIN lc USING (post_id) WHERE p.type = 'card' AND lc.likes BETWEEN 3 AND 30)
         WHERE rn = 1),
f AS (SELECT DISTINCT leader_id, follower_id FROM follow_edges),
pairs AS (SELECT a.user_id, b.user_id AS peer_id, min(a.goal_id) AS goal_id
          FROM am a JOIN am b ON a.goal_id = b.goal_id AND a.user_id <> b.user_id
          WHERE a.user_id IN (SELECT follower_id FROM f) GROUP BY 1, 2),
c AS (SELECT pr.user_id, b.post_id, b.likes, pr.goal_id FROM pairs pr JOIN best b ON b.peer_id = pr.peer_id
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.follower_id = pr.user_id AND f.leader_id = pr.peer_id))
SELECT user_id, post_id, likes, goal_id FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY likes DESC, post_id) AS rn FROM c)
WHERE rn <= 100
"""

HOME_FEED_SQL = f"""
WITH a AS ({FOLLOWEE_LIKED_POSTS_SQL}), b AS ({SAME_GOAL_POSTS_SQL}), c AS ({NEARBY_POSTS_SQL}), d AS ({SIMILAR_USER_POSTS_SQL}),
u AS (SELECT user_id, post_id, likes, 'followee_liked_posts' AS list FROM a UNION ALL SELECT user_id, post_id, likes, 'same_goal_posts' FROM b
      UNION ALL SELECT user_id, post_id, likes, 'nearby_posts' FROM c UNION ALL SELECT user_id, post_id, likes, 'similar_user_posts' FROM d),
p AS (SELECT *, row_number() OVER (PARTITION BY list, user_id ORDER BY likes DESC, post_id) AS spot FROM u),
m AS (SELECT user_id, post_id, list_sort(list(DISTINCT list)) AS lists, min(spot) AS best_place FROM p GROUP BY 1, 2),
s AS (SELECT m.* FROM m JOIN posts USING (post_id) WHERE NOT is_deleted AND owner_id <> user_id
      AND NOT EXISTS (SELECT 1 FROM post_likes l WHERE l.user_id = m.user_id AND l.post_id = m.post_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY len(lists) DESC, best_place, post_id) AS INT) AS place,
       post_id, lists, best_place FROM s QUALIFY place <= 50
"""
