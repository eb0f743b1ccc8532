"""The daily fact table of user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegraph.functions.state import input_state
from pulsegraph.operators import facts
from pulsegraph.plans.health import NORMALIZE_STEP_ACTIVITY_SQL
from pulsegraph.sources.tables import Tables


def daily_user_facts(spark: SparkSession, root: str, days: tuple[str, str] | None = None,
                     table: str | None = None) -> DataFrame:
    """What every real user did on each local day, from which reports and features are cut.

    Written to ``table`` (default: a folder of these tables in the shared state folder), partitioned
    by day. A run for ``days``, a pair (first day, day after the last), replaces those days only. Returns
    the rows of this run."""
    table = table or input_state(spark, "daily_user_facts", root)
    return facts.replace_days(facts.daily_user_facts(Tables(spark, root), days), table, days)


# Reference SQL (DuckDB) over views named like the tables.
DAILY_USER_FACTS_SQL = f"""
WITH e AS (
  SELECT uid AS user_id, make_timestamp(login_time * 1000) AS t, 'logins' AS m, 1 AS n FROM login_log
  UNION ALL SELECT owner_id, created_at AT TIME ZONE 'UTC', 'posts', 1 FROM posts
  UNION ALL SELECT user_id, liked_at AT TIME ZONE 'UTC', 'likes', 1 FROM post_likes
  UNION ALL SELECT user_id, "at" AT TIME ZONE 'UTC', kind || 's', 1 FROM social_log WHERE kind IN ('comment', 'share')
  UNION ALL SELECT user_id, "at" AT TIME ZONE 'UTC', 'checkins', 1 FROM goal_log WHERE action = 'checkin'
  UNION ALL SELECT "from", sent_at AT TIME ZONE 'UTC', 'messages', 1 FROM chat_messages
  UNION ALL SELECT uid, record_ts, 'steps', steps FROM ({NORMALIZE_STEP_ACTIVITY_SQL}))
SELECT user_id, CAST(t + INTERVAL 8 HOUR AS DATE) AS day,
       {", ".join(f"CAST(coalesce(sum(n) FILTER (m = '{m}'), 0) AS BIGINT) AS {m}" for m in facts.MEASURES)}
FROM e WHERE user_id >= 1075 AND t IS NOT NULL GROUP BY 1, 2
"""
