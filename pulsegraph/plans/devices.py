"""Jobs over phones and chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegraph.operators import devices as D
from pulsegraph.operators import engagement as E
from pulsegraph.sources.tables import Tables


def _activity(t: Tables) -> DataFrame:
    return E.activity_wide(E.user_activity(t.follow_edges, t.post_likes, t.social_log, t.posts))


def chat_crosstabs(spark: SparkSession, root: str) -> DataFrame:
    """Chat partners per sender against profile, activity and phone."""
    t = Tables(spark, root)
    return D.chat_crosstabs(t.chat_messages, t.accounts, _activity(t))


def device_chat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of users who chat, per screen size and phone model."""
    t = Tables(spark, root)
    return D.device_chat_rate(t.accounts, t.chat_messages)


def gender_chat_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that women and men use in chat, and which lean to women."""
    t = Tables(spark, root)
    return D.gender_chat_words(t.chat_messages, t.accounts)


def screen_models(spark: SparkSession, root: str) -> DataFrame:
    """Distinct phone models per screen size."""
    return D.screen_models(Tables(spark, root).accounts)


def model_crosstabs(spark: SparkSession, root: str) -> DataFrame:
    """Phone model against gender, birth year and activity."""
    t = Tables(spark, root)
    return D.model_crosstabs(t.accounts, _activity(t))


def model_activity_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean activity counts for listed phone models and for all users."""
    t = Tables(spark, root)
    return D.model_activity_means(t.accounts, _activity(t))


def chat_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned message texts per light chat user."""
    return D.chat_corpus(Tables(spark, root).chat_messages)


# Reference SQL (DuckDB) over views named like the tables.
_PHONES = """ph AS (
  SELECT user_id, nullif(regexp_replace(phone_model, '\\s+', '', 'g'), '') AS model,
         CASE WHEN len(string_split(resolution, ',')) = 2
                   AND try_cast(string_split(resolution, ',')[1] AS BIGINT) IS NOT NULL
                   AND try_cast(string_split(resolution, ',')[2] AS BIGINT) IS NOT NULL
              THEN greatest(try_cast(string_split(resolution, ',')[1] AS BIGINT),
                            try_cast(string_split(resolution, ',')[2] AS BIGINT)) END AS screen
  FROM accounts)"""

SCREEN_MODELS_SQL = f"""
WITH {_PHONES}
SELECT screen, list_sort(list(DISTINCT model) FILTER (WHERE model IS NOT NULL)) AS models
FROM ph WHERE screen IS NOT NULL GROUP BY 1
"""

DEVICE_CHAT_RATE_SQL = f"""
WITH {_PHONES},
s AS (SELECT DISTINCT "from" AS user_id FROM chat_messages),
l AS (SELECT 'screen' AS "by", CAST(screen AS VARCHAR) AS key, user_id FROM ph WHERE screen IS NOT NULL
      UNION ALL SELECT 'model', model, user_id FROM ph WHERE model IS NOT NULL),
a AS (SELECT "by", key, count(*) AS users, count(s.user_id) AS senders FROM l LEFT JOIN s USING (user_id) GROUP BY 1, 2)
SELECT "by", key, senders / users AS rate, users FROM a
WHERE senders > 0 AND (("by" = 'screen' AND users >= 100) OR ("by" = 'model' AND users > 100))
"""

GENDER_CHAT_WORDS_SQL = """
WITH light AS (SELECT "from" AS user_id FROM chat_messages GROUP BY 1 HAVING count(*) <= 100),
p AS (SELECT "from" AS user_id, unnest(regexp_split_to_array(lower(payload.bodies[1].msg), '[\\s\\v\\x{85}\\p{Z}]+')) AS piece FROM chat_messages),
w AS (SELECT DISTINCT user_id, lower(trim(gender)) AS g, regexp_replace(piece, '[\\s()\\[\\]{}<>,.!?;:''"]', '', 'g') AS word
      FROM p JOIN light USING (user_id) JOIN accounts USING (user_id) WHERE lower(trim(gender)) IN ('f', 'm')),
u AS (SELECT * FROM w WHERE word <> ''),
n AS (SELECT count(DISTINCT user_id) FILTER (WHERE g = 'f') AS w, count(DISTINCT user_id) FILTER (WHERE g = 'm') AS m FROM u),
c AS (SELECT word, count(*) FILTER (WHERE g = 'f') AS women, count(*) FILTER (WHERE g = 'm') AS men FROM u GROUP BY 1)
SELECT word, women, men, ((women + 1) / (n.w + 2)) / ((men + 1) / (n.m + 2)) AS lean FROM c, n
"""

CHAT_CORPUS_SQL = """
WITH light AS (SELECT "from" AS user_id FROM chat_messages GROUP BY 1 HAVING count(*) <= 100),
texts AS (SELECT "from" AS user_id, sent_at, msg_id,
                 regexp_replace(payload.bodies[1].msg, '[\\s()\\[\\]{}<>,.!?;:''"]', '', 'g') AS text
          FROM chat_messages)
SELECT user_id, list(text ORDER BY sent_at, msg_id) AS messages
FROM texts WHERE text IS NOT NULL AND user_id IN (SELECT user_id FROM light)
GROUP BY user_id
"""

_ACTIVITY = """activity AS (
  SELECT user_id, feature, count(*) AS n FROM (
    SELECT follower_id AS user_id, 'following' AS feature FROM follow_edges
    UNION ALL SELECT leader_id, 'followers' FROM follow_edges
    UNION ALL SELECT user_id, 'likes' FROM post_likes
    UNION ALL SELECT owner_id, 'posts' FROM posts) GROUP BY 1, 2)"""

MODEL_ACTIVITY_MEANS_SQL = f"""
WITH {_PHONES},
{_ACTIVITY},
p AS (SELECT user_id, model FROM ph WHERE model IS NOT NULL),
tagged AS (SELECT model, user_id FROM p WHERE model IN ('Mi6', 'iPhone7', 'P20Pro')
           UNION ALL SELECT 'All', user_id FROM p)
SELECT t.model, a.feature, avg(a.n) AS mean
FROM tagged t JOIN activity a USING (user_id) WHERE a.n > 0 GROUP BY 1, 2
"""

MODEL_CROSSTABS_SQL = f"""
WITH {_PHONES},
{_ACTIVITY},
p AS (SELECT user_id, model FROM ph WHERE model IS NOT NULL),
base AS (SELECT user_id, nullif(lower(trim(gender)), '') AS gender, nullif(substr(birthday, 1, 4), '') AS birth_year
         FROM accounts),
long AS (SELECT 'gender' AS feature, user_id, gender AS value FROM base
         UNION ALL SELECT 'birth_year', user_id, birth_year FROM base
         UNION ALL SELECT feature, user_id, CAST(n AS VARCHAR) FROM activity WHERE n > 0)
SELECT l.feature, p.model, l.value, count(*) AS users
FROM p JOIN long l USING (user_id) WHERE l.value IS NOT NULL GROUP BY 1, 2, 3
"""

CHAT_CROSSTABS_SQL = f"""
WITH {_PHONES},
{_ACTIVITY},
partners AS (SELECT "from" AS user_id, count(DISTINCT "to") AS partners FROM chat_messages GROUP BY 1),
base AS (SELECT user_id, nullif(lower(trim(gender)), '') AS gender, nullif(substr(birthday, 1, 4), '') AS birth_year
         FROM accounts),
long AS (SELECT 'gender' AS feature, user_id, gender AS value FROM base
         UNION ALL SELECT 'birth_year', user_id, birth_year FROM base
         UNION ALL SELECT feature, user_id, CAST(n AS VARCHAR) FROM activity WHERE n > 0
         UNION ALL SELECT 'screen', user_id, CAST(screen AS VARCHAR) FROM ph
         UNION ALL SELECT 'model', user_id, model FROM ph)
SELECT l.feature, c.partners, l.value, count(*) AS users
FROM partners c JOIN long l USING (user_id)
WHERE l.value IS NOT NULL AND c.user_id IN (SELECT user_id FROM accounts)
GROUP BY 1, 2, 3
"""
