"""Column expressions shared by all jobs.

Local time: the app's users live in UTC+8. Day boundaries, hours and periods
are computed from epoch values with fixed arithmetic, so results do not
depend on the session or JVM time zone.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Accounts below this id are staff and bot accounts.
REAL_USER_MIN_ID = 1075
# Offset of the app's local time zone from UTC.
LOCAL_OFFSET_HOURS = 8

# Pairs of rows that a task of an expanding join builds. Counting and ranking them takes
# about 300 bytes each.
_PAIRS_PER_TASK = 1_000_000

_US_PER_HOUR = 3_600_000_000
_MS_PER_HOUR = 3_600_000
_LOCAL_TZ = dt.timezone(dt.timedelta(hours=LOCAL_OFFSET_HOURS))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time ----

def local_instant(day: str | dt.date, hours: float = 0) -> dt.datetime:
    """Local midnight of ``day`` (plus ``hours``) as an aware UTC datetime."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=_LOCAL_TZ)
    return (start + dt.timedelta(hours=hours)).astimezone(dt.timezone.utc)


def utc_instant(day: str | dt.date, hours: float = 0) -> dt.datetime:
    """UTC midnight of ``day`` (plus ``hours``) as an aware datetime."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start + dt.timedelta(hours=hours)


def epoch_ms(instant: dt.datetime) -> int:
    return int(instant.timestamp() * 1000)


def local_epoch_ms(day: str | dt.date, hours: float = 0) -> int:
    """Epoch milliseconds of local midnight of ``day``."""
    return epoch_ms(local_instant(day, hours))


def ts_lit(instant: dt.datetime) -> Column:
    """Timestamp literal for an aware datetime, independent of session zone."""
    return F.timestamp_micros(F.lit(int(instant.timestamp() * 1_000_000)))


def local_date(ts: str | Column) -> Column:
    """Local (UTC+8) calendar date of a timestamp column."""
    micros = F.unix_micros(col(ts)) + LOCAL_OFFSET_HOURS * _US_PER_HOUR
    return F.date_from_unix_date(F.floor(micros / (24 * _US_PER_HOUR)).cast("int"))


def local_date_ms(ms: str | Column) -> Column:
    """Local (UTC+8) calendar date of an epoch-milliseconds column."""
    shifted = col(ms) + LOCAL_OFFSET_HOURS * _MS_PER_HOUR
    return F.date_from_unix_date(F.floor(shifted / (24 * _MS_PER_HOUR)).cast("int"))


def local_date_s(s: str | Column) -> Column:
    """Local (UTC+8) calendar date of an epoch-seconds column."""
    return local_date_ms(col(s) * 1000)


def local_hour_ms(ms: str | Column) -> Column:
    """Local (UTC+8) hour of day, 0-23, of an epoch-milliseconds column."""
    shifted = col(ms) + LOCAL_OFFSET_HOURS * _MS_PER_HOUR
    return F.pmod(F.floor(shifted / _MS_PER_HOUR), F.lit(24)).cast("int")


def ms_to_ts(ms: str | Column) -> Column:
    return F.timestamp_millis(col(ms))


def in_local_period(ts: str | Column, start: str, end: str) -> Column:
    """``ts`` lies in ``[start, end)`` local days; compares raw values so the
    predicate is pushed into the Parquet scan."""
    return (col(ts) >= F.lit(local_instant(start))) & (col(ts) < F.lit(local_instant(end)))


def in_local_period_ms(ms: str | Column, start: str, end: str) -> Column:
    return (col(ms) >= F.lit(local_epoch_ms(start))) & (col(ms) < F.lit(local_epoch_ms(end)))


# ---------------------------------------------------------- attributes ----

def is_real(user: str | Column, min_id: int = REAL_USER_MIN_ID) -> Column:
    return col(user) >= F.lit(min_id)


def norm_text(c: str | Column) -> Column:
    """Trimmed lower-case text; null stays null."""
    return F.lower(F.trim(col(c)))


def strict_gender(c: str | Column) -> Column:
    """'f' or 'm' after trimming and lower-casing, else null."""
    g = norm_text(c)
    return F.when(g.isin("f", "m"), g)


def platform(channel: str | Column) -> Column:
    """Install platform embedded in a channel name."""
    ch = F.lower(col(channel))
    return (F.when(ch.contains("ios") | ch.contains("appstore"), F.lit("ios"))
            .when(ch.contains("android"), F.lit("android"))
            .otherwise(F.lit("unknown")))


def age_at(birthday: str | Column, as_of: str, malformed: int = -1) -> Column:
    """Age on ``as_of`` from a ``yyyy-MM-dd`` birthday.

    Year difference, plus one when the as-of month-day is after the
    birthday's month-day (so it reads one more than calendar age except on
    and shortly before the birthday). Anything else gives ``malformed``.
    """
    b = col(birthday)
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    ok = b.rlike(pattern)
    year = F.regexp_extract(b, pattern, 1).try_cast("bigint")
    month_day = F.concat(F.regexp_extract(b, pattern, 2), F.lit("-"),
                         F.regexp_extract(b, pattern, 3))
    as_of_year = int(as_of[:4])
    as_of_md = as_of[5:10]
    age = F.lit(as_of_year) - year + F.when(F.lit(as_of_md) > month_day, 1).otherwise(0)
    return F.when(ok & b.isNotNull(), age).otherwise(F.lit(malformed)).cast("int")


def cohort_age(birthday: str | Column, as_of: str) -> Column:
    """Age for cohort tables: missing or outside 10-130 becomes -1."""
    age = age_at(birthday, as_of)
    return F.when((age >= 10) & (age <= 130), age).otherwise(F.lit(-1))


def phone_model(c: str | Column) -> Column:
    """Phone model with all white space removed, case kept."""
    return F.regexp_replace(col(c), r"\s+", "")


def screen_size(resolution: str | Column) -> Column:
    """Longer side of a ``w,h`` resolution; null when it does not parse."""
    parts = F.split(col(resolution), ",")
    a = F.try_element_at(parts, F.lit(1)).try_cast("bigint")
    b = F.try_element_at(parts, F.lit(2)).try_cast("bigint")
    return F.when((F.size(parts) == 2) & a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def norm_device(c: str | Column) -> Column:
    return norm_text(c)


# ------------------------------------------------------------- ranking ----

def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows per ``by`` group under a total ``order``.

    A ``row_number`` filtered by a literal is planned as a window group
    limit, so each partition is cut to ``k`` rows per key before the
    exchange.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def tasks_for(spark: SparkSession, pairs: float) -> int:
    """Number of tasks that share the work on ``pairs`` pairs of rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(pairs / _PAIRS_PER_TASK))


def pair_within_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str,
                       right_id: str, chunk_rows: int = 2000) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``keys`` (all pairs of rows that
    share a group), splitting large groups so that no task pairs a whole
    large group.

    Every group with ``n > chunk_rows`` rows on the left is cut into ``s =
    ceil(n / chunk_rows)`` chunks on each side by a hash of the row's id;
    every left chunk meets every right chunk in its own task, so a group
    holding a third of all rows becomes ``s * s`` tasks of ``chunk_rows **
    2`` pairs each. The table of chunk counts has no broadcast hint: the
    planner broadcasts it only when its measured size allows. The chunking
    never changes the result, only how the work is spread.

    Small inputs can have very many pairs, so the tasks are numbered by the
    pairs to build, not by the bytes read.
    """
    on = [*keys, "_ca", "_cb"]
    lhs, rhs = paired_chunks(left, right, keys, left_id, right_id, chunk_rows)
    return lhs.join(rhs, on).drop("_ca", "_cb")


def paired_chunks(left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str,
                  chunk_rows: int = 2000) -> tuple[DataFrame, DataFrame]:
    """Both sides of ``pair_within_groups`` before the join: rows that meet are equal in ``keys``,
    ``_ca`` and ``_cb``."""
    keys = list(keys)
    pairs = (left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_l"))
             .join(right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_r")), keys)
             .agg(F.sum(F.col("_l").cast("double") * F.col("_r"))).first()[0] or 0)
    hot = (left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_rows)
           .select(*keys, F.ceil(F.col("_n") / chunk_rows).cast("int").alias("_s")))
    chunks = F.coalesce(F.col("_s"), F.lit(1))
    lhs = (left.join(hot, keys, "left")
           .withColumn("_ca", F.pmod(F.xxhash64(left_id), chunks).cast("int"))
           .withColumn("_cb", F.explode(F.sequence(F.lit(0), chunks - 1)))
           .drop("_s"))
    rhs = (right.join(hot, keys, "left")
           .withColumn("_cb", F.pmod(F.xxhash64(right_id), chunks).cast("int"))
           .withColumn("_ca", F.explode(F.sequence(F.lit(0), chunks - 1)))
           .drop("_s"))
    on = keys + ["_ca", "_cb"]
    if pairs > _PAIRS_PER_TASK:
        tasks = tasks_for(left.sparkSession, pairs)
        lhs, rhs = lhs.repartition(tasks, *on), rhs.repartition(tasks, *on)
    return lhs, rhs


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], buckets: int = 64) -> DataFrame:
    """Inner join on low-cardinality ``keys`` (such as gender) where each key
    holds a large share of ``big``: ``big`` rows are spread over ``buckets``
    by a hash of all their columns and ``small`` is repeated once per
    bucket, so one key's rows are joined by many tasks."""
    keys = list(keys)
    b = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(buckets)).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return b.join(s, keys + ["_salt"]).drop("_salt")


def ranked_head(df: DataFrame, keys: Sequence[str], order: Sequence[Column], need: DataFrame,
                rank_col: str = "rank", chunks: int = 32) -> DataFrame:
    """Rank the rows of each ``keys`` group under the total ``order`` and keep
    ranks 1 to ``need`` (a DataFrame of ``keys`` plus a ``need`` column;
    groups without a row are dropped).

    Every group is cut into ``chunks`` hash chunks; each chunk keeps its own
    first ``need`` rows, and only those heads are ranked together. The
    result is exact, and no task sorts a whole large group.
    """
    keys = list(keys)
    d = (df.join(need.select(*keys, F.col("need").alias("_need")), keys)
         .withColumn("_c", F.pmod(F.xxhash64(*df.columns), F.lit(chunks))))
    local = (d.withColumn("_l", F.row_number().over(Window.partitionBy(*keys, "_c").orderBy(*order)))
             .where(F.col("_l") <= F.col("_need")))
    ranked = (local.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
              .where(F.col(rank_col) <= F.col("_need")))
    return ranked.drop("_c", "_l", "_need")


# ------------------------------------------------------------ entities ----

def distinct_follows(follow_edges: DataFrame, drop_self: bool = True) -> DataFrame:
    """Distinct (leader_id, follower_id) pairs."""
    f = follow_edges.select("leader_id", "follower_id")
    if drop_self:
        f = f.where(F.col("leader_id") != F.col("follower_id"))
    return f.distinct()


def active_users(login_log: DataFrame, since: str = "2025-06-01",
                 min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Real users with a login on or after local midnight of ``since``."""
    return (login_log.where(F.col("login_time") >= F.lit(local_epoch_ms(since)))
            .where(is_real("uid", min_id))
            .select(F.col("uid").alias("user_id")).distinct())


def memberships(goal_log: DataFrame) -> DataFrame:
    """Distinct (user_id, goal_id) with a join row; leaves are ignored."""
    return (goal_log.where(F.col("action") == "join")
            .select("user_id", "goal_id").distinct())


def new_users(accounts: DataFrame, start: str = "2025-06-01", end: str = "2025-07-01",
              min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Real accounts registered in ``[start, end)`` local days, with the
    gender and platform used by growth reports."""
    return (accounts.where(is_real("user_id", min_id))
            .where(in_local_period("registered_at", start, end))
            .select("user_id", "registered_at", "birthday",
                    F.coalesce(norm_text("gender"), F.lit("unknown")).alias("gender"),
                    platform("channel").alias("platform")))
