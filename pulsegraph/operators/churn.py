"""Risk that a user stops coming back, learned from earlier months.

Time before the cut-off is divided into periods of 30 days, counted backwards. What a
user did up to the end of a period is known there, and whether they logged in during
the next one tells if they were lost. The same features at the cut-off give the risk.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions.common import REAL_USER_MIN_ID, is_real, local_epoch_ms
from pulsegraph.functions.state import RunFolder

_DAY = 86_400_000
DAYS = 30
FEATURES = ("recency", "days", "last_week", "logins", "days_before", "days_long_before", "tenure", "likes", "posts",
            "follows", "talks")


def activity(logins: DataFrame, likes: DataFrame, posts: DataFrame, follows: DataFrame, social: DataFrame,
             cut: int, periods: int) -> DataFrame:
    """(user_id, ms, kind) of everything users did before ``cut``; logins from all
    time, the rest from as many periods as features are cut for."""
    since, until = F.timestamp_millis(F.lit(cut - periods * DAYS * _DAY)), F.timestamp_millis(F.lit(cut))

    def rows(df: DataFrame, user: str, at: str, kind: str) -> DataFrame:
        return df.where((F.col(at) >= since) & (F.col(at) < until)).select(
            F.col(user).alias("user_id"), F.unix_millis(at).alias("ms"), F.lit(kind).alias("kind"))

    return (logins.where(F.col("login_time") < cut)
            .select(F.col("uid").alias("user_id"), F.col("login_time").alias("ms"), F.lit("login").alias("kind"))
            .unionByName(rows(likes, "user_id", "liked_at", "like")).unionByName(rows(posts, "owner_id", "created_at", "post"))
            .unionByName(rows(follows, "follower_id", "followed_at", "follow")).unionByName(rows(social, "user_id", "at", "talk")))


def period_features(events: DataFrame, cut: int, periods: int, min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """One row per user and period with a login, ``period`` 0 being the last one before
    ``cut``: the features at its end, and whether the user came ``back`` in the next.

    Events are first added up by user and period, where a bit mask keeps the days with a
    login; neighbouring periods then meet in one window over that small table.
    """
    before = F.lit(cut - 1) - F.col("ms")
    age = before % (DAYS * _DAY)
    login = F.col("kind") == "login"
    day = F.expr(f"shiftleft(1L, CAST((({cut} - 1 - ms) % {DAYS * _DAY}) div {_DAY} AS INT))")
    per = (events.where(is_real("user_id", min_id)).groupBy("user_id", F.floor(before / (DAYS * _DAY)).alias("period"))
           .agg(F.bit_or(F.when(login, day)).alias("mask"), F.min(F.when(login, age)).alias("age"),
                F.max(F.when(login, before)).alias("oldest"), F.count(F.when(login, 1)).alias("logins"),
                *[F.count(F.when(F.col("kind") == kind, 1)).alias(name)
                  for kind, name in (("like", "likes"), ("post", "posts"), ("follow", "follows"), ("talk", "talks"))])
           .where(F.col("mask").isNotNull()).withColumn("days", F.bit_count("mask")))
    user = Window.partitionBy("user_id")
    near = user.orderBy("period")
    earlier = [F.coalesce(F.sum("days").over(near.rangeBetween(n, n)), F.lit(0)) for n in (1, 2)]
    rows = per.select(
        "user_id", "period", (F.col("age") / _DAY).alias("recency"), "days",
        F.bit_count(F.col("mask").bitwiseAND(127)).alias("last_week"), "logins",
        earlier[0].alias("days_before"), earlier[1].alias("days_long_before"),
        ((F.max("oldest").over(user) - F.col("period") * DAYS * _DAY) / _DAY).alias("tenure"),
        "likes", "posts", "follows", "talks", (F.count("days").over(near.rangeBetween(-1, -1)) > 0).alias("back"))
    return rows.where(F.col("period") <= periods).select(
        "user_id", "period", "back", *[F.log1p(F.col(name).cast("double")).alias(name) for name in FEATURES])


def churn_risk(logins: DataFrame, likes: DataFrame, posts: DataFrame, follows: DataFrame, social: DataFrame,
               day: str, periods: int = 6) -> DataFrame:
    """Every real user with a login in the 30 days before local midnight of ``day``: whether
    they were ``lost``, with no login in the 30 days from then on, and the ``risk`` of that, from 0 to 1.

    A logistic model learns from the ``periods`` earlier cut-offs, 30 days apart, whose outcome was
    known by ``day``. Nothing from ``day`` on reaches the features. Where no earlier user was lost, or
    all were, there is nothing to learn and the risk grows with the days since the last login.
    """
    cut = local_epoch_ms(day)
    events = activity(logins, likes, posts, follows, social, cut, periods + 1)
    rows = RunFolder(logins.sparkSession, "churn").write("features", period_features(events, cut, periods))
    train = rows.where("period > 0").withColumn("label", (~F.col("back")).cast("double"))
    seen, lost = train.agg(F.count("label"), F.sum("label")).first()
    if seen and 0 < lost < seen:
        table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
        model = LogisticRegression(regParam=0.003, maxIter=100).fit(table.select("features", "label"))
        score = sum((F.col(name) * float(w) for name, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        risk = 1 / (1 + F.exp(-score))
    else:
        risk = F.expm1("recency") / DAYS
    later = (logins.where((F.col("login_time") >= cut) & (F.col("login_time") < cut + DAYS * _DAY))
             .select(F.col("uid").alias("user_id")).distinct().withColumn("came", F.lit(True)))
    return (rows.where("period = 0").join(later, "user_id", "left")
            .select("user_id", F.col("came").isNull().alias("lost"), F.round(risk, 9).alias("risk")))
