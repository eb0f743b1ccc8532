"""Daily fact table: what every real user did on each local day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.common import (in_local_period, in_local_period_ms, is_real, local_date,
                                         local_date_ms)
from pulsegraph.functions.state import RunFolder, list_children
from pulsegraph.sources.tables import Tables
from pulsegraph.sources.wearables import read_records, step_activity

MEASURES = ("logins", "posts", "likes", "comments", "shares", "checkins", "messages", "steps")


def _events(rows: DataFrame, user: str, at: str, measure: str | Column, days: tuple[str, str] | None,
            in_ms: bool = False, value: str | None = None) -> DataFrame:
    """Rows (user_id, day, measure, n); the period is compared with the raw time, so scans skip other days."""
    if days:
        rows = rows.where((in_local_period_ms if in_ms else in_local_period)(at, *days))
    day = local_date_ms(at) if in_ms else local_date(at)
    return rows.where(is_real(user) & F.col(at).isNotNull()).select(
        F.col(user).alias("user_id"), day.alias("day"),
        (F.lit(measure) if isinstance(measure, str) else measure).alias("measure"),
        (F.col(value) if value else F.lit(1)).cast("bigint").alias("n"))


def daily_user_facts(t: Tables, days: tuple[str, str] | None = None) -> DataFrame:
    """Counts of each user's events by local day, for local days in ``[start, end)`` or all days.

    All events are summed in one shuffle, after a partial sum where they are read, so neither a
    very active user nor a busy day is gathered in one task. Events without a time have no day.
    """
    social = t.social_log.where(F.col("kind").isin("comment", "share"))
    sources = [
        _events(t.login_log, "uid", "login_time", "logins", days, in_ms=True),
        _events(t.posts, "owner_id", "created_at", "posts", days),
        _events(t.post_likes, "user_id", "liked_at", "likes", days),
        _events(social, "user_id", "at", F.concat("kind", F.lit("s")), days),
        _events(t.goal_log.where("action = 'checkin'"), "user_id", "at", "checkins", days),
        _events(t.chat_messages, "from", "sent_at", "messages", days),
        _events(step_activity(read_records(t.spark, t.path("wearable_records"))), "uid", "record_time", "steps", days,
                in_ms=True, value="steps"),
    ]
    events = sources[0]
    for more in sources[1:]:
        events = events.unionByName(more)
    return events.groupBy("user_id", "day").agg(
        *[F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).alias(m) for m in MEASURES])


def replace_days(facts: DataFrame, table: str, days: tuple[str, str] | None = None) -> DataFrame:
    """Write ``facts`` to ``table``, partitioned by day, and return its rows of ``days``.

    Only the days in ``[start, end)`` (default: all) are replaced, also those that have no rows any more.
    """
    spark = facts.sparkSession
    run = RunFolder(spark, "daily_user_facts_run")
    rows = run.write("rows", facts)
    (rows.hint("rebalance", F.col("day")).write.mode("overwrite")  # few files a day; a very full day is split
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    stored = {name.split("=")[1] for name in list_children(spark, table) if name.startswith("day=")}
    for day in stored - {str(r.day) for r in rows.select("day").distinct().collect()}:
        if not days or days[0] <= day < days[1]:
            rows.limit(0).drop("day").write.mode("overwrite").parquet(f"{table}/day={day}")
    run.drop("rows")
    written = spark.read.schema(facts.schema).parquet(table).select(*facts.columns)
    return written.where((F.col("day") >= F.lit(days[0]).cast("date")) & (F.col("day") < F.lit(days[1]).cast("date"))) if days else written
