"""Jobs over registrations and logins: growth, retention and churn."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsegraph.functions.common import memberships, new_users
from pulsegraph.functions.state import input_state
from pulsegraph.operators import churn
from pulsegraph.operators import engagement as E
from pulsegraph.operators import growth as R
from pulsegraph.sources.sinks import write_report
from pulsegraph.sources.tables import Tables

MONTH = ("2025-06-01", "2025-07-01")
AS_OF = "2025-07-01"


def _new(t: Tables) -> DataFrame:
    return new_users(t.accounts, *MONTH)


def registrations(spark: SparkSession, root: str) -> DataFrame:
    """June 2025 sign-ups in total, by gender and by platform."""
    return R.registrations(_new(Tables(spark, root)))


def new_user_ages(spark: SparkSession, root: str) -> DataFrame:
    """June 2025 sign-ups by gender and age."""
    return R.new_user_ages(_new(Tables(spark, root)), AS_OF)


def new_user_interests(spark: SparkSession, root: str) -> DataFrame:
    """Tags used and goals joined by June 2025 sign-ups, by gender."""
    t = Tables(spark, root)
    return R.new_user_interests(_new(t), t.posts, memberships(t.goal_log), t.topics)


def new_user_posting(spark: SparkSession, root: str) -> DataFrame:
    """Posting rates of June 2025 sign-ups by gender and platform."""
    t = Tables(spark, root)
    return R.new_user_posting(_new(t), t.posts)


def new_user_post_mix(spark: SparkSession, root: str) -> DataFrame:
    """Post mix of June 2025 sign-ups by gender and platform."""
    t = Tables(spark, root)
    return R.new_user_post_mix(_new(t), t.posts)


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Share of the 26-28 June sign-ups active since 30 June."""
    t = Tables(spark, root)
    return R.cohort_activity(_new(t), t.login_log, ["2025-06-26", "2025-06-27", "2025-06-28"], "2025-06-30")


def next_day_retention(spark: SparkSession, root: str) -> DataFrame:
    """Next-day return of each sign-up day, per platform."""
    t = Tables(spark, root)
    return R.next_day_retention(t.accounts, t.login_log)


def login_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Login masks over the first four days of each sign-up day."""
    t = Tables(spark, root)
    return R.login_patterns(t.accounts, t.login_log)


def one_visit_users(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups who left within a minute of registering."""
    t = Tables(spark, root)
    return R.one_visit_users(t.accounts, t.login_log)


def _activity(t: Tables) -> DataFrame:
    return E.activity_wide(E.user_activity(t.follow_edges, t.post_likes, t.social_log, t.posts))


def stay_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Activity of the 1-7 May 2025 cohort, stayed against lost."""
    t = Tables(spark, root)
    return R.stay_histograms(t.accounts, t.login_log, _activity(t), "2025-05-01", "2025-05-08", "2025-06-01")


def stayed_or_lost(spark: SparkSession, root: str) -> DataFrame:
    """Whether each user of the 1-7 May 2025 cohort still logs in."""
    t = Tables(spark, root)
    return R.stayed_or_lost(t.accounts, t.login_log, "2025-05-01", "2025-05-08", "2025-06-01")


def onboarding_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many new users follow, then like, then post in their first 30 days."""
    t = Tables(spark, root)
    return R.onboarding_funnel(t.accounts, t.follow_edges, t.post_likes, t.posts)


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users of each day from January to June 2025."""
    return R.rolling_active_users(Tables(spark, root).login_log, "2025-01-01", "2025-06-30",
                                  {"day_users": 1, "week_users": 7, "month_users": 30})


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk on 1 June 2025 that each recently active user stops coming back."""
    t = Tables(spark, root)
    return churn.churn_risk(t.login_log, t.post_likes, t.posts, t.follow_edges, t.social_log, "2025-06-01")


def churned_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile histograms of churned users."""
    t = Tables(spark, root)
    return R.churned_user_profile(t.accounts, t.login_log, _activity(t), AS_OF)


def real_user_profiles_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned real-user account rows, also written as a tab-separated report to ``out`` (default:
    a new folder in the shared state folder of these tables)."""
    rows = R.real_user_profiles_export(Tables(spark, root).accounts)
    write_report(rows, out or f"{input_state(spark, 'profile_report', root)}/{uuid.uuid4().hex}", "tsv")
    return rows


# Reference SQL (DuckDB) over views named like the tables.
_NEW = """new AS (
  SELECT user_id, registered_at, birthday, coalesce(lower(trim(gender)), 'unknown') AS gender,
         CASE WHEN lower(channel) LIKE '%ios%' OR lower(channel) LIKE '%appstore%' THEN 'ios'
              WHEN lower(channel) LIKE '%android%' THEN 'android' ELSE 'unknown' END AS platform
  FROM accounts WHERE user_id >= 1075
    AND registered_at >= TIMESTAMPTZ '2025-05-31 16:00:00+00' AND registered_at < TIMESTAMPTZ '2025-06-30 16:00:00+00')"""

STAYED_OR_LOST_SQL = """
SELECT user_id, CASE WHEN user_id IN (SELECT uid FROM login_log WHERE login_time >= 1748707200000) THEN 'S' ELSE 'L' END AS status
FROM accounts WHERE user_id >= 1075
  AND registered_at >= TIMESTAMPTZ '2025-04-30 16:00:00+00' AND registered_at < TIMESTAMPTZ '2025-05-07 16:00:00+00'
"""

ONBOARDING_FUNNEL_SQL = """
WITH n AS (SELECT user_id, CAST(date_trunc('month', registered_at + INTERVAL 8 HOUR) AS DATE) AS month, registered_at AS r,
                  CASE WHEN lower(channel) LIKE '%ios%' OR lower(channel) LIKE '%appstore%' THEN 'ios'
                       WHEN lower(channel) LIKE '%android%' THEN 'android' ELSE 'unknown' END AS platform
           FROM accounts WHERE user_id >= 1075),
f AS (SELECT user_id, min(followed_at) AS f FROM n JOIN follow_edges ON follower_id = user_id
      WHERE followed_at >= r AND followed_at < r + INTERVAL 720 HOUR GROUP BY 1),
l AS (SELECT user_id, min(liked_at) AS l FROM n JOIN f USING (user_id) JOIN post_likes USING (user_id)
      WHERE liked_at >= f AND liked_at < r + INTERVAL 720 HOUR GROUP BY 1),
p AS (SELECT DISTINCT user_id, 1 AS p FROM n JOIN l USING (user_id) JOIN posts ON owner_id = user_id
      WHERE created_at >= l AND created_at < r + INTERVAL 720 HOUR)
SELECT month, platform, count(*) AS signed_up, count(f) AS followed, count(l) AS liked, count(p) AS posted
FROM n LEFT JOIN f USING (user_id) LEFT JOIN l USING (user_id) LEFT JOIN p USING (user_id) GROUP BY 1, 2
"""

ROLLING_ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT uid, CAST(epoch_ms(login_time + 28800000) AS DATE) AS login FROM login_log WHERE uid >= 1075),
c AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, count(DISTINCT uid) FILTER (WHERE login = day) AS day_users,
       count(DISTINCT uid) FILTER (WHERE login > day - 7) AS week_users, count(DISTINCT uid) AS month_users
FROM c LEFT JOIN d ON login <= day AND login > day - 30 GROUP BY day
"""

REGISTRATIONS_SQL = f"""
WITH {_NEW},
r AS (SELECT 'total' AS dimension, 'all' AS value, count(*) AS n FROM new
      UNION ALL SELECT 'gender', gender, count(*) FROM new GROUP BY 2
      UNION ALL SELECT 'platform', platform, count(*) FROM new GROUP BY 2)
SELECT dimension, value, n, n / (SELECT count(*) FROM new) AS share FROM r
"""

NEW_USER_POST_MIX_SQL = f"""
WITH {_NEW}
SELECT gender, platform, count(DISTINCT new.user_id) AS users, count(p.post_id) AS posts,
       count(p.post_id) FILTER (WHERE p.type = 'card') AS pictures,
       count(p.post_id) FILTER (WHERE p.type = 'goal' AND p.status IN (0, 2)) AS goal_posts,
       count(p.post_id) FILTER (WHERE p.type = 'goal' AND p.status = 2) AS with_content,
       count(p.post_id) FILTER (WHERE p.type = 'goal' AND p.status = 0) AS without_content
FROM new LEFT JOIN posts p ON p.owner_id = new.user_id GROUP BY 1, 2
"""

NEW_USER_POSTING_SQL = f"""
WITH {_NEW},
per AS (SELECT new.user_id, gender, platform, count(p.post_id) AS posts
        FROM new LEFT JOIN posts p ON p.owner_id = new.user_id GROUP BY 1, 2, 3),
l AS (SELECT 'gender' AS dimension, gender AS value, posts FROM per
      UNION ALL SELECT 'platform', platform, posts FROM per),
a AS (SELECT dimension, value, count(*) AS users, count(*) FILTER (WHERE posts > 0) AS posters,
             sum(posts) AS posts FROM l GROUP BY 1, 2)
SELECT dimension, value, users, posters, posts, posters / users AS poster_rate, posts / posters AS posts_per_poster,
       users / (SELECT count(*) FROM new) AS user_share FROM a WHERE posters > 0
"""

NEXT_DAY_RETENTION_SQL = """
WITH s AS (SELECT user_id, CAST(registered_at + INTERVAL 8 HOUR AS DATE) AS day,
                  CASE WHEN lower(channel) LIKE '%ios%' OR lower(channel) LIKE '%appstore%' THEN 'ios'
                       WHEN lower(channel) LIKE '%android%' THEN 'android' ELSE 'unknown' END AS platform
           FROM accounts WHERE user_id >= 1075),
l AS (SELECT uid AS user_id, CAST(make_timestamp(login_time * 1000) + INTERVAL 8 HOUR AS DATE) AS lday,
             lower(trim(client)) AS client FROM login_log),
r AS (SELECT s.user_id, s.day, s.platform, bool_or(l.client = s.platform) AS same
      FROM s JOIN l ON l.user_id = s.user_id AND l.lday = s.day + 1 GROUP BY 1, 2, 3),
ret AS (SELECT day, platform, count(*) AS returned FROM r WHERE same GROUP BY 1, 2
        UNION ALL SELECT day, 'all', count(*) FROM r GROUP BY 1),
reg AS (SELECT day, platform, count(*) AS registered FROM s GROUP BY 1, 2
        UNION ALL SELECT day, 'all', count(*) FROM s GROUP BY 1)
SELECT day, platform, returned, registered, 100.0 * returned / registered AS pct FROM ret JOIN reg USING (day, platform)
"""

LOGIN_PATTERNS_SQL = """
WITH s AS (SELECT user_id, CAST(registered_at + INTERVAL 8 HOUR AS DATE) AS day FROM accounts WHERE user_id >= 1075),
l AS (SELECT uid AS user_id, CAST(make_timestamp(login_time * 1000) + INTERVAL 8 HOUR AS DATE) AS lday FROM login_log),
b AS (SELECT s.user_id, s.day, bit_or(1 << CAST(l.lday - s.day AS INT)) AS mask
      FROM s JOIN l ON l.user_id = s.user_id AND l.lday - s.day BETWEEN 0 AND 3 GROUP BY 1, 2),
c AS (SELECT day, mask, count(*) AS users FROM b WHERE mask IN (1, 3, 7, 15) GROUP BY 1, 2)
SELECT c.day, CAST(mask AS INT) AS mask, users, 100.0 * users / t.n AS pct
FROM c JOIN (SELECT day, count(*) AS n FROM s GROUP BY 1) t USING (day)
"""

REAL_USER_PROFILES_EXPORT_SQL = """
SELECT user_id,
       CASE WHEN lower(trim(gender)) IN ('f', 'm') THEN lower(trim(gender)) END AS gender,
       CASE WHEN lower(channel) LIKE '%ios%' OR lower(channel) LIKE '%appstore%' THEN 'ios'
            WHEN lower(channel) LIKE '%android%' THEN 'android' ELSE 'unknown' END AS platform,
       CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(birthday, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(birthday, '[0-9]{8}') THEN try_strptime(birthday, '%Y%m%d')::DATE END AS birthday,
       registered_at
FROM accounts WHERE user_id >= 1075
"""

COHORT_ACTIVITY_SQL = f"""
WITH {_NEW},
d AS (SELECT *, CAST(registered_at + INTERVAL 8 HOUR AS DATE) AS cohort_day FROM new
      WHERE CAST(CAST(registered_at + INTERVAL 8 HOUR AS DATE) AS VARCHAR) IN ('2025-06-26', '2025-06-27', '2025-06-28')),
a AS (SELECT DISTINCT uid FROM login_log WHERE login_time >= 1751212800000),
f AS (SELECT d.*, a.uid IS NOT NULL AS act FROM d LEFT JOIN a ON a.uid = d.user_id),
c AS (SELECT cohort_day, coalesce(gender, 'all') AS gender, coalesce(platform, 'all') AS platform,
             count(*) AS signed, count(*) FILTER (WHERE act) AS active
      FROM f GROUP BY GROUPING SETS ((cohort_day), (cohort_day, gender), (cohort_day, platform),
                                     (cohort_day, gender, platform)))
SELECT *, active / signed AS rate FROM c WHERE active > 0
"""

_AGE_AS_OF_JULY = """CASE WHEN regexp_full_match(birthday, '([0-9]{4})-([0-9]{2})-([0-9]{2})')
            THEN 2025 - CAST(substr(birthday, 1, strpos(birthday, '-') - 1) AS INT)
                 + CASE WHEN '07-01' > right(birthday, 5) THEN 1 ELSE 0 END
            ELSE -1 END"""

NEW_USER_AGES_SQL = f"""
SELECT coalesce(lower(trim(gender)), 'unknown') AS gender, CAST({_AGE_AS_OF_JULY} AS INT) AS age, count(*) AS n
FROM accounts
WHERE user_id >= 1075 AND registered_at >= TIMESTAMPTZ '2025-05-31 16:00:00+00'
  AND registered_at < TIMESTAMPTZ '2025-06-30 16:00:00+00'
GROUP BY 1, 2
"""

ONE_VISIT_USERS_SQL = """
WITH s AS (SELECT user_id, registered_at, CAST(registered_at + INTERVAL 8 HOUR AS DATE) AS day
           FROM accounts WHERE user_id >= 1075),
l AS (SELECT uid, login_time, CAST(make_timestamp(login_time * 1000) + INTERVAL 8 HOUR AS DATE) AS lday
      FROM login_log),
last AS (SELECT s.user_id, max(l.login_time) AS last_ms
         FROM s JOIN l ON l.uid = s.user_id AND l.lday BETWEEN s.day AND s.day + 3 GROUP BY 1),
flag AS (SELECT s.day, CASE WHEN last.last_ms IS NOT NULL
                             AND last.last_ms * 1000 - epoch_us(s.registered_at) < 60000000 THEN 1 ELSE 0 END AS one
         FROM s LEFT JOIN last USING (user_id))
SELECT day, sum(one) AS users, 100.0 * sum(one) / count(*) AS pct FROM flag GROUP BY day
"""

NEW_USER_INTERESTS_SQL = """
WITH new AS (SELECT user_id, coalesce(lower(trim(gender)), 'unknown') AS gender FROM accounts
             WHERE user_id >= 1075 AND registered_at >= TIMESTAMPTZ '2025-05-31 16:00:00+00'
               AND registered_at < TIMESTAMPTZ '2025-06-30 16:00:00+00'),
tags AS (SELECT DISTINCT owner_id AS user_id, t.id FROM posts, unnest(tag_ids) AS t(id) WHERE t.id IS NOT NULL),
goals AS (SELECT DISTINCT user_id, goal_id AS id FROM goal_log WHERE action = 'join'),
uses AS (SELECT 'tag' AS kind, user_id, id FROM tags UNION ALL SELECT 'goal', user_id, id FROM goals)
SELECT u.kind, u.id, n.gender, t.name, count(DISTINCT u.user_id) AS n
FROM uses u JOIN new n USING (user_id) LEFT JOIN topics t ON t.topic_id = u.id
GROUP BY u.kind, u.id, n.gender, t.name
"""

_ACTIVITY_COUNTS = """activity AS (
  SELECT user_id, feature, count(*) AS n FROM (
    SELECT follower_id AS user_id, 'following' AS feature FROM follow_edges
    UNION ALL SELECT leader_id, 'followers' FROM follow_edges
    UNION ALL SELECT user_id, 'likes' FROM post_likes
    UNION ALL SELECT user_id, 'comments' FROM social_log WHERE kind = 'comment'
    UNION ALL SELECT owner_id, 'posts' FROM posts) GROUP BY 1, 2)"""

STAY_HISTOGRAMS_SQL = f"""
WITH {_ACTIVITY_COUNTS},
cohort AS (SELECT user_id FROM accounts
           WHERE user_id >= 1075 AND registered_at >= TIMESTAMPTZ '2025-04-30 16:00:00+00'
             AND registered_at < TIMESTAMPTZ '2025-05-07 16:00:00+00'),
status AS (SELECT c.user_id,
                  CASE WHEN EXISTS (SELECT 1 FROM login_log l WHERE l.uid = c.user_id
                                    AND l.login_time >= 1748707200000) THEN 'S' ELSE 'L' END AS status
           FROM cohort c),
features AS (SELECT unnest(['following', 'followers', 'likes', 'comments', 'posts']) AS feature)
SELECT s.status, f.feature, coalesce(a.n, 0) AS value, count(*) AS users
FROM status s CROSS JOIN features f
LEFT JOIN activity a ON a.user_id = s.user_id AND a.feature = f.feature
GROUP BY 1, 2, 3
"""

CHURNED_USER_PROFILE_SQL = f"""
WITH {_ACTIVITY_COUNTS},
span AS (SELECT uid AS user_id, min(login_time) AS first_ms, max(login_time) AS last_ms
         FROM login_log WHERE uid >= 1075 GROUP BY 1),
churned AS (SELECT user_id FROM span
            WHERE last_ms - first_ms <= 5 * 86400000 AND last_ms < 1751299200000 - 5 * 86400000),
wide AS (SELECT c.user_id, lower(trim(a.gender)) AS gender,
                CASE WHEN regexp_full_match(substr(a.birthday, 1, 4), '[0-9]{{4}}') THEN substr(a.birthday, 1, 4)
                     ELSE 'unknown' END AS birth_year,
                CAST(coalesce((SELECT n FROM activity x WHERE x.user_id = c.user_id AND x.feature = 'following'), 0)
                     AS VARCHAR) AS following,
                CAST(coalesce((SELECT n FROM activity x WHERE x.user_id = c.user_id AND x.feature = 'followers'), 0)
                     AS VARCHAR) AS followers,
                CAST(coalesce((SELECT n FROM activity x WHERE x.user_id = c.user_id AND x.feature = 'likes'), 0)
                     AS VARCHAR) AS likes,
                CAST(coalesce((SELECT n FROM activity x WHERE x.user_id = c.user_id AND x.feature = 'posts'), 0)
                     AS VARCHAR) AS posts
         FROM churned c LEFT JOIN accounts a USING (user_id)),
long AS (SELECT 'gender' AS feature, gender AS value FROM wide
         UNION ALL SELECT 'birth_year', birth_year FROM wide
         UNION ALL SELECT 'following', following FROM wide
         UNION ALL SELECT 'followers', followers FROM wide
         UNION ALL SELECT 'likes', likes FROM wide
         UNION ALL SELECT 'posts', posts FROM wide)
SELECT feature, value, count(*) AS users FROM long GROUP BY 1, 2
"""
