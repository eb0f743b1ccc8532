"""Goals: gender-leaning goals, peer goal recommendations, check-in streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions.common import (REAL_USER_MIN_ID, is_real, local_date,
                                         norm_text, tasks_for, top_k)


def gender_goals(members: DataFrame, accounts: DataFrame, min_members: int = 30,
                 min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Goals joined by at least two genders go to the gender with most
    members (ties smaller gender) when that count exceeds ``min_members``."""
    g = accounts.select("user_id", norm_text("gender").alias("gender")).where(F.col("gender").isNotNull())
    counts = (members.where(is_real("user_id", min_id)).join(g, "user_id")
              .groupBy("goal_id", "gender").agg(F.count(F.lit(1)).alias("members")))
    w = Window.partitionBy("goal_id")
    ranked = (counts.withColumn("ngenders", F.count(F.lit(1)).over(w))
              .withColumn("rn", F.row_number().over(w.orderBy(F.col("members").desc(), F.col("gender")))))
    return (ranked.where((F.col("rn") == 1) & (F.col("ngenders") >= 2) & (F.col("members") > min_members))
            .select("goal_id", "gender", "members"))


def gender_goal_recs(members: DataFrame, accounts: DataFrame, assigned: DataFrame,
                     min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Every goal assigned to a real user's gender that they have not joined.

    The goals of a gender are sent to its users as a few arrays, from which those
    already joined are taken out before they become rows. So the rows, which are
    very many by nature, are never shuffled.
    """
    users = (accounts.where(is_real("user_id", min_id))
             .select("user_id", norm_text("gender").alias("gender")).where(F.col("gender").isNotNull()))
    goals = (assigned.groupBy("gender", F.pmod(F.xxhash64("goal_id"), F.lit(64)).alias("part"))
             .agg(F.collect_list("goal_id").alias("goals")).drop("part"))
    joined = (members.join(assigned.select("goal_id"), "goal_id", "left_semi")
              .groupBy("user_id").agg(F.collect_set("goal_id").alias("joined")))
    left = F.when(F.col("joined").isNull(), F.col("goals")).otherwise(F.array_except("goals", "joined"))
    return (users.join(joined, "user_id", "left").join(F.broadcast(goals), "gender")
            .select("user_id", F.explode(left).alias("goal_id"), "gender"))


def peer_goal_recs(members: DataFrame, size_range=(10, 800), min_shared: int = 2, k: int = 100) -> DataFrame:
    """Goals of peers who share at least ``min_shared`` mid-sized goals.

    Only goals with at most ``size_range[1]`` members are paired, which
    bounds the pairs per goal. Each member gets the goal's list of members, so
    that no single pair is sent between tasks.

    A peer offers at least the mid-sized goals that the user lacks. Once
    closer peers offer ``k`` goals, peers who share fewer are left out.
    """
    sizes = (members.groupBy("goal_id").agg(F.count(F.lit(1)).alias("size"))
             .where(F.col("size").between(*size_range)))
    mid = members.join(sizes.select("goal_id"), "goal_id", "left_semi")
    own = mid.groupBy("user_id").agg(F.count(F.lit(1)).alias("own"))
    lists = (mid.join(own, "user_id").groupBy("goal_id")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("user_id").alias("peer_id"), "own"))).alias("peers")))
    pairs = sizes.agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0
    met = (mid.join(lists, "goal_id").repartition(tasks_for(members.sparkSession, pairs), "user_id")
           .select("user_id", F.inline("peers")).where(F.col("user_id") != F.col("peer_id")))
    peers = (met.groupBy("user_id", "peer_id").agg(F.count(F.lit(1)).alias("shared"), F.max("own").alias("own"))
             .where(F.col("shared") >= min_shared))
    closer = Window.partitionBy("user_id").orderBy(F.col("shared").desc()).rangeBetween(Window.unboundedPreceding, -1)
    peers = (peers.withColumn("offered", F.coalesce(F.sum(F.col("own") - F.col("shared")).over(closer), F.lit(0)))
             .where(F.col("offered") < k).select("user_id", "peer_id", "shared"))
    offers = (peers.join(members.select(F.col("user_id").alias("peer_id"), "goal_id"), "peer_id")
              .join(members.select("user_id", "goal_id"), ["user_id", "goal_id"], "left_anti"))
    return top_k(offers, ["user_id"], [F.col("shared").desc(), F.col("goal_id"), F.col("peer_id")], k) \
        .select("user_id", "goal_id", "peer_id", "shared")


def goal_size_histogram(members: DataFrame) -> DataFrame:
    """Number of goals per member count."""
    return (members.groupBy("goal_id").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("size").agg(F.count(F.lit(1)).alias("goals")))


def checkins(goal_log: DataFrame) -> DataFrame:
    return goal_log.where(F.col("action") == "checkin")


def checkin_days(goal_log: DataFrame, min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Distinct local check-in dates per real user."""
    return (checkins(goal_log).where(is_real("user_id", min_id))
            .groupBy("user_id").agg(F.count_distinct(local_date("at")).alias("days")))


def max_goal_streak(goal_log: DataFrame) -> DataFrame:
    """Longest run of consecutive check-in days within one goal per user.

    Gaps and islands: over distinct (user, goal, day), ``day - row_number``
    is constant along a run of consecutive days.
    """
    days = checkins(goal_log).select("user_id", "goal_id", local_date("at").alias("day")).distinct()
    w = Window.partitionBy("user_id", "goal_id").orderBy("day")
    runs = (days.withColumn("grp", F.date_sub("day", F.row_number().over(w)))
            .groupBy("user_id", "goal_id", "grp").agg(F.count(F.lit(1)).alias("streak")))
    best = (runs.groupBy("user_id", "goal_id").agg(F.max("streak").alias("streak")))
    return top_k(best, ["user_id"], [F.col("streak").desc(), F.col("goal_id")], 1) \
        .select("user_id", F.col("streak").cast("int"), "goal_id")


def streak_histograms(streaks: DataFrame, activity: DataFrame) -> DataFrame:
    """Users by streak ('all'), and by streak crossed with each nonzero
    activity count. ``activity``: user_id, feature, n."""
    allf = streaks.select(F.lit("all").alias("feature"), "streak", F.lit(0).cast("bigint").alias("value"), "user_id")
    feats = (streaks.join(activity.where(F.col("n") > 0), "user_id")
             .select("feature", "streak", F.col("n").alias("value"), "user_id"))
    return (allf.unionByName(feats).groupBy("feature", "streak", "value")
            .agg(F.count(F.lit(1)).alias("users")))
