"""Erasing users from all tables.

Every table has rules that say which of its columns name a user or a post. A row
goes when any of them names an erased one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.common import is_real, local_epoch_ms, local_instant

# What each table holds about people: SQL expressions that name a user, and ones that name a post.
NAMES_USER = {
    "accounts": ["user_id"],
    "follow_edges": ["leader_id", "follower_id"],
    "posts": ["owner_id"],
    "post_likes": ["user_id"],
    "goal_log": ["user_id"],
    "wearable_records": ["uid"],
    "login_log": ["uid"],
    "chat_messages": ["`from`", "`to`"],
    "social_log": ["user_id", "recipient_id"],
    "flag_list": ["user_id", "CASE WHEN kind = 'follow' THEN target_id END"],
    "app_log_lines": [],
    "published_recs": ["user_id"],
    "position_log": ["user_id"],
}
NAMES_POST = {
    "posts": ["post_id"],
    "post_likes": ["post_id"],
    "flag_list": ["CASE WHEN kind = 'like' THEN target_id END"],
    "social_log": [r"try_cast(regexp_extract(target, r'^/card/([1-9][0-9]*)\z', 1) AS BIGINT)"],
}


def idle_users(accounts: DataFrame, login_log: DataFrame, since: str) -> DataFrame:
    """Real users registered before local day ``since`` who have not logged in from then on."""
    old = accounts.where(is_real("user_id") & (F.col("registered_at") < F.lit(local_instant(since))))
    seen = login_log.where(F.col("login_time") >= local_epoch_ms(since)).select(F.col("uid").alias("user_id"))
    return old.select("user_id").distinct().join(seen, "user_id", "left_anti")


def _naming_lines(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct texts of log lines that hold a user's id as a whole run of digits."""
    runs = F.array_distinct(F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))
    return (lines.select("line", F.explode(runs).alias("run"))
            .join(users.select(F.col("user_id").cast("string").alias("run")), "run", "left_semi")
            .select("line").distinct())


def without_users(name: str, rows: DataFrame, users: DataFrame, posts: DataFrame) -> DataFrame:
    """``rows`` of table ``name`` that name none of ``users`` (user_id) and none of ``posts`` (post_id)."""
    columns = rows.columns
    rules = [(e, users) for e in NAMES_USER[name]] + [(e, posts) for e in NAMES_POST.get(name, [])]
    for expression, erased in rules:
        rows = (rows.withColumn("_named", F.expr(expression))
                .join(erased.toDF("_erased"), F.col("_named") == F.col("_erased"), "left_anti").select(*columns))
    if name == "app_log_lines":
        rows = rows.join(_naming_lines(rows, users), "line", "left_anti").select(*columns)
    return rows


def without_candidates(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Published lists without ``users`` among the candidates, the others in their order, and whether a
    list lost any (``changed``)."""
    lists = recs.select("candidates").distinct()
    hits = (lists.select("candidates", F.explode(F.array_distinct("candidates")).alias("user_id"))
            .join(users, "user_id").groupBy("candidates").agg(F.collect_list("user_id").alias("_gone")))
    kept = F.filter("candidates", lambda c: ~F.coalesce(F.array_contains("_gone", c), F.lit(False)))
    return (recs.join(hits, "candidates", "left")
            .withColumn("candidates", F.when(F.col("_gone").isNull(), F.col("candidates")).otherwise(kept))
            .select(*recs.columns, F.col("_gone").isNotNull().alias("changed")))
