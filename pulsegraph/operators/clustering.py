"""Behaviour and time-of-day clustering with Spark ML.

Feature vectors are built with DataFrame aggregates and assembled into ML
vectors by ``array_to_vector``; the fits are Spark ML estimators, so the
data stays distributed. Cluster numbers are arbitrary labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions.common import (REAL_USER_MIN_ID, is_real, local_date,
                                         local_hour_ms, norm_device, norm_text)

BEHAVIOUR_WIDTH = 53
HOURS = 24


def behaviour_features(accounts: DataFrame, likes: DataFrame, posts: DataFrame, follow_edges: DataFrame,
                       as_of: str = "2025-07-01", min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Sparse one-hot behaviour indexes per real user.

    For feature f (likes given, likes received, card posts, goal posts,
    following, followers, account age in days) with value v >= 1 the index
    is ``7 f + min(6, floor(ln v))``; gender 'f', 'm' and other map to 50,
    51 and 52.
    """
    owners = posts.select("post_id", "owner_id")
    counts = (likes.select(F.col("user_id"), F.lit(0).alias("f"))
              .unionByName(likes.join(owners, "post_id").select(F.col("owner_id").alias("user_id"), F.lit(1).alias("f")))
              .unionByName(posts.where(F.col("type") == "card").select(F.col("owner_id").alias("user_id"), F.lit(2).alias("f")))
              .unionByName(posts.where(F.col("type") == "goal").select(F.col("owner_id").alias("user_id"), F.lit(3).alias("f")))
              .unionByName(follow_edges.select(F.col("follower_id").alias("user_id"), F.lit(4).alias("f")))
              .unionByName(follow_edges.select(F.col("leader_id").alias("user_id"), F.lit(5).alias("f")))
              .where(is_real("user_id", min_id))
              .groupBy("user_id", "f").agg(F.count(F.lit(1)).alias("v")))
    users = accounts.where(is_real("user_id", min_id))
    age = users.select("user_id", F.lit(6).alias("f"),
                       F.datediff(F.to_date(F.lit(as_of)), local_date("registered_at")).cast("bigint").alias("v"))
    bucket = (counts.unionByName(age).where(F.col("v") >= 1)
              .select("user_id", (7 * F.col("f") + F.least(F.lit(6), F.floor(F.log(F.col("v"))))).cast("int").alias("index")))
    g = norm_text("gender")
    gender = users.select("user_id", F.when(g == "f", 50).when(g == "m", 51).otherwise(52).cast("int").alias("index"))
    return bucket.join(users.select("user_id"), "user_id", "left_semi").unionByName(gender).distinct()


def one_hot_vectors(features: DataFrame, width: int = BEHAVIOUR_WIDTH) -> DataFrame:
    """(user_id, features) with a dense 0/1 vector of ``width``."""
    idx = features.groupBy("user_id").agg(F.collect_set("index").alias("ix"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                        lambda i: F.when(F.array_contains("ix", i), F.lit(1.0)).otherwise(F.lit(0.0)))
    from pyspark.ml.functions import array_to_vector
    return idx.select("user_id", array_to_vector(dense).alias("features"))


def behaviour_clusters(features: DataFrame, k: int = 8, iterations: int = 20, seed: int = 7) -> DataFrame:
    """Gaussian mixture over the one-hot behaviour vectors; (user_id, cluster,
    probability of that cluster)."""
    from pyspark.ml.clustering import GaussianMixture
    from pyspark.ml.functions import vector_to_array
    vec = one_hot_vectors(features).cache()
    try:
        model = GaussianMixture(k=k, maxIter=iterations, seed=seed, featuresCol="features").fit(vec)
        out = model.transform(vec)
        return out.select("user_id", F.col("prediction").alias("cluster"),
                          F.array_max(vector_to_array("probability")).alias("probability"))
    finally:
        vec.unpersist()


def step_profiles(records: DataFrame, min_peak: float = 500.0) -> DataFrame:
    """Pedometer users' mean steps per hour as shares of their hourly sum,
    for users whose largest hourly mean exceeds ``min_peak``."""
    hourly = (records.where(norm_device("device") == "pedometer")
              .select("uid", F.posexplode("info.steps").alias("hour", "s"))
              .groupBy("uid", "hour").agg(F.avg("s").alias("mean")))
    w = Window.partitionBy("uid")
    return (hourly.withColumn("peak", F.max("mean").over(w)).withColumn("total", F.sum("mean").over(w))
            .where(F.col("peak") > min_peak)
            .select("uid", F.col("hour").cast("int"), (F.col("mean") / F.col("total")).alias("share")))


def _profile_vectors(profiles: DataFrame, key: str, value: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    arr = (profiles.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("hour", value))).alias("m"))
           .select(key, F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                                    lambda h: F.coalesce(F.col("m")[h].cast("double"), F.lit(0.0))).alias("arr")))
    return arr.select(key, "arr", array_to_vector("arr").alias("features"))


def step_profile_clusters(profiles: DataFrame, method: str = "kmeans", k: int = 4, iterations: int = 20,
                          seed: int = 7) -> DataFrame:
    """Cluster hourly step profiles; mean share per (cluster, hour) with the
    cluster size."""
    from pyspark.ml.clustering import GaussianMixture, KMeans
    vec = _profile_vectors(profiles, "uid", "share").cache()
    try:
        est = (KMeans(k=k, maxIter=iterations, seed=seed) if method == "kmeans"
               else GaussianMixture(k=k, maxIter=iterations, seed=seed))
        assigned = est.fit(vec).transform(vec).select("uid", F.col("prediction").alias("cluster"), "arr")
        sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"))
        means = (assigned.select("cluster", F.posexplode("arr").alias("hour", "share"))
                 .groupBy("cluster", "hour").agg(F.avg("share").alias("share")))
        return means.join(sizes, "cluster").select("cluster", F.col("hour").cast("int"), "share", "users")
    finally:
        vec.unpersist()


def login_profiles(logins: DataFrame, min_logins: int = 3) -> DataFrame:
    """Logins per local hour, with shares, for users with more than
    ``min_logins`` logins."""
    per = logins.groupBy("uid", local_hour_ms("login_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("uid")
    return (per.withColumn("total", F.sum("n").over(w)).where(F.col("total") > min_logins)
            .select("uid", "hour", "n", (F.col("n") / F.col("total")).alias("share")))


def login_time_clusters(profiles: DataFrame, k: int = 4, iterations: int = 20, seed: int = 7) -> DataFrame:
    """k-means on 24-hour login shares; per (cluster, hour) the cluster size
    and the mean raw count over members who logged in at that hour."""
    from pyspark.ml.clustering import KMeans
    vec = _profile_vectors(profiles, "uid", "share").cache()
    try:
        assigned = KMeans(k=k, maxIter=iterations, seed=seed).fit(vec).transform(vec) \
            .select("uid", F.col("prediction").alias("cluster"))
        sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"))
        means = (profiles.join(assigned, "uid").groupBy("cluster", "hour")
                 .agg(F.avg("n").alias("mean_logins")))
        return means.join(sizes, "cluster").select("cluster", "hour", "users", "mean_logins")
    finally:
        vec.unpersist()
