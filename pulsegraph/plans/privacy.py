"""Erasing people's data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsegraph.functions.state import checkpoint_root
from pulsegraph.operators import erasure
from pulsegraph.sources.tables import Tables


def erase_idle_accounts(spark: SparkSession, root: str, users: DataFrame | None = None,
                        since: str = "2024-07-01", out: str | None = None) -> DataFrame:
    """Erase ``users`` (column user_id; by default real users registered before ``since`` without a
    login from then on) and their posts from every table.

    Writes all tables anew under ``out`` (default: a new folder in the shared state folder) and leaves
    those under ``root`` as they are. Every written table is searched again, and the job fails if one
    still names an erased user. Returns for each table the rows before, the rows removed and, for
    published lists, the rows that stay but lost candidates."""
    out = (out or f"{checkpoint_root(spark)}/without_idle_accounts/{uuid.uuid4().hex}").rstrip("/")
    t, written = Tables(spark, root), Tables(spark, out)
    if users is None:
        users = erasure.idle_users(t.accounts, t.login_log, since)
    users.select("user_id").where("user_id IS NOT NULL").distinct().write.parquet(f"{out}/_erased/users")
    users = spark.read.parquet(f"{out}/_erased/users")
    (t.posts.join(users.toDF("owner_id"), "owner_id", "left_semi").select("post_id").where("post_id IS NOT NULL")
     .distinct().write.parquet(f"{out}/_erased/posts"))
    posts = spark.read.parquet(f"{out}/_erased/posts")

    report = []
    for name in erasure.NAMES_USER:
        rows, changed = t.read(name), 0
        kept = erasure.without_users(name, rows, users, posts)
        if name == "published_recs":
            kept = erasure.without_candidates(kept, users)
            changed = kept.where("changed").count()
            kept = kept.drop("changed")
        kept.write.parquet(written.path(name))
        after = written.read(name)
        n = after.count()
        left = n - erasure.without_users(name, after, users, posts).count()
        if name == "published_recs":
            left += erasure.without_candidates(after, users).where("changed").count()
        if left:
            raise RuntimeError(f"{left} rows of {name} still name an erased user")
        before = rows.count()
        report.append((name, before, before - n, changed))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_changed long")


# Reference SQL (DuckDB) over views named like the tables: a condition for the rows of each table that go.
_GONE = {
    "accounts": "user_id IN u",
    "follow_edges": "leader_id IN u OR follower_id IN u",
    "posts": "owner_id IN u OR post_id IN p",
    "post_likes": "user_id IN u OR post_id IN p",
    "goal_log": "user_id IN u",
    "wearable_records": "uid IN u",
    "login_log": "uid IN u",
    "chat_messages": '"from" IN u OR "to" IN u',
    "social_log": "user_id IN u OR recipient_id IN u OR target IN (SELECT '/card/' || post_id FROM p)",
    "flag_list": "user_id IN u OR (kind = 'follow' AND target_id IN u) OR (kind = 'like' AND target_id IN p)",
    "app_log_lines": "len(list_intersect(regexp_extract_all(line, '[0-9]+'), (SELECT list(CAST(user_id AS VARCHAR)) FROM u))) > 0",
    "published_recs": "user_id IN u",
    "position_log": "user_id IN u",
}
_CHANGED = "NOT coalesce(user_id IN u, false) AND list_has_any(candidates, (SELECT list(user_id) FROM u))"

ERASE_IDLE_ACCOUNTS_SQL = """
WITH u AS MATERIALIZED (
  SELECT DISTINCT user_id FROM accounts WHERE user_id >= 1075 AND registered_at < TIMESTAMPTZ '2024-06-30 16:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM login_log WHERE uid = user_id AND login_time >= 1719763200000)),
p AS MATERIALIZED (SELECT DISTINCT post_id FROM posts WHERE owner_id IN (FROM u) AND post_id IS NOT NULL)
""" + "UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER ({gone}) AS rows_removed, "
    f"{f'count(*) FILTER ({_CHANGED})' if name == 'published_recs' else 0} AS rows_changed FROM {name}\n"
    for name, gone in _GONE.items()).replace("IN u", "IN (FROM u)").replace("IN p", "IN (FROM p)")
