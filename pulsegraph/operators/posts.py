"""Post recommenders and trending scores.

Candidate generation is a chain of equi-joins with anti-joins for the
exclusions. Per-group lists that could be large (goal members, map cells)
are ranked once per group and each user takes only the head they can use,
through an equi-join on (group, rank).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions.common import (REAL_USER_MIN_ID, is_real, norm_text,
                                         pair_within_groups, paired_chunks, ranked_head, tasks_for,
                                         top_k, ts_lit, utc_instant)
from pulsegraph.functions.ranking import numbered
from pulsegraph.functions.shared_keys import best_listed, top_shared
from pulsegraph.functions.state import RunFolder


def like_counts(likes: DataFrame, name: str = "likes") -> DataFrame:
    """Like rows per post (repeats count)."""
    return likes.groupBy("post_id").agg(F.count(F.lit(1)).alias(name))


def distinct_liker_counts(likes: DataFrame, name: str = "likes") -> DataFrame:
    """Distinct likers per post."""
    return (likes.select("user_id", "post_id").distinct()
            .groupBy("post_id").agg(F.count(F.lit(1)).alias(name)))


def card_posts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("type") == "card")


# ------------------------------------------------------ followee likes ----

def followee_liked_posts(follows: DataFrame, likes: DataFrame, posts: DataFrame, active: DataFrame,
                         max_likers: int = 100, max_owner_followers: int = 1000,
                         k: int = 100) -> DataFrame:
    """Posts liked by 1 to ``max_likers`` of an active user's followees.

    ``follows`` and ``likes`` are distinct rows already limited to real
    users. The owner must have 1 to ``max_owner_followers`` followers and not
    be followed by the user; posts the user liked are dropped. ``likes`` is
    the post's distinct liker count; ``liker`` the smallest liking followee.
    """
    owner_followers = follows.groupBy(F.col("leader_id").alias("owner_id")).agg(F.count(F.lit(1)).alias("nf"))
    eligible = (posts.select("post_id", "owner_id")
                .join(owner_followers.where(F.col("nf").between(1, max_owner_followers)), "owner_id")
                .select("post_id", "owner_id"))
    user_followees = (follows.join(active.withColumnRenamed("user_id", "follower_id"), "follower_id", "left_semi")
                      .select(F.col("follower_id").alias("user_id"), F.col("leader_id").alias("followee")))
    liked = likes.select(F.col("user_id").alias("followee"), "post_id")
    cands = (user_followees.join(liked, "followee")
             .groupBy("user_id", "post_id")
             .agg(F.count(F.lit(1)).alias("nliking"), F.min("followee").alias("liker"))
             .where(F.col("nliking").between(1, max_likers))
             .join(eligible, "post_id")
             .join(likes.select("user_id", "post_id"), ["user_id", "post_id"], "left_anti")
             .join(follows.select(F.col("follower_id").alias("user_id"), F.col("leader_id").alias("owner_id")),
                   ["user_id", "owner_id"], "left_anti")
             .join(distinct_liker_counts(likes), "post_id"))
    return top_k(cands, ["user_id"], [F.col("likes").desc(), F.col("post_id")], k) \
        .select("user_id", "post_id", "likes", "liker")


# ---------------------------------------------------------- same goal ----

def best_post_per_owner(posts: DataFrame, likes: DataFrame, like_range=(3, 30)) -> DataFrame:
    """Each owner's most-liked card post among those with a like count in the
    inclusive range (ties smaller post_id)."""
    counted = (card_posts(posts).select("post_id", "owner_id").join(like_counts(likes), "post_id")
               .where(F.col("likes").between(*like_range)))
    return top_k(counted, ["owner_id"], [F.col("likes").desc(), F.col("post_id")], 1)


def same_goal_posts(members: DataFrame, posts: DataFrame, likes: DataFrame, follows: DataFrame,
                    active: DataFrame, like_range=(3, 30), k: int = 100) -> DataFrame:
    """Best posts of unfollowed active peers who joined the same goals.

    Peers' best posts are ranked once per goal, only as far down as some member
    can use. A user takes from each of
    their goals the first ``k`` entries plus as many as they exclude
    (themselves and peers they follow), so no goal's member list is paired
    with itself.
    """
    act_members = members.join(active, "user_id", "left_semi")
    best = best_post_per_owner(posts, likes, like_range).select(
        F.col("owner_id").alias("peer_id"), "post_id", "likes")
    candidates = act_members.select("goal_id", F.col("user_id").alias("peer_id")).join(best, "peer_id")
    followers = follows.select(F.col("follower_id").alias("user_id")).distinct()
    users = act_members.join(followers, "user_id", "left_semi")
    exclusions = (follows.select(F.col("follower_id").alias("user_id"), F.col("leader_id").alias("peer_id"))
                  .unionByName(users.select("user_id", F.col("user_id").alias("peer_id"))).distinct())
    excl_per_goal = (exclusions.join(users, "user_id")
                     .join(candidates.select("goal_id", "peer_id"), ["goal_id", "peer_id"], "left_semi")
                     .groupBy("user_id", "goal_id").agg(F.count(F.lit(1)).alias("nexcl")))
    per_user = (users.join(excl_per_goal, ["user_id", "goal_id"], "left")
                .select("user_id", "goal_id", (F.lit(k) + F.coalesce("nexcl", F.lit(0))).alias("need")))
    order = [F.col("likes").desc(), F.col("post_id")]
    need = per_user.groupBy("goal_id").agg(F.max("need").alias("need"))
    goal_list = ranked_head(candidates, ["goal_id"], order, need, rank_col="grank")
    wanted = per_user.select("user_id", "goal_id", F.explode(F.sequence(F.lit(1), F.col("need"))).alias("grank"))
    picks = (wanted.join(goal_list, ["goal_id", "grank"])
             .join(exclusions, ["user_id", "peer_id"], "left_anti")
             .select("user_id", "peer_id", "post_id", "likes").distinct())
    top = top_k(picks, ["user_id"], [F.col("likes").desc(), F.col("post_id")], k)
    shared = (top.select("user_id", "peer_id").distinct()
              .join(act_members, "user_id")
              .join(act_members.select(F.col("user_id").alias("peer_id"), "goal_id"), ["peer_id", "goal_id"])
              .groupBy("user_id", "peer_id").agg(F.min("goal_id").alias("goal_id")))
    return top.join(shared, ["user_id", "peer_id"]).select("user_id", "post_id", "likes", "goal_id")


# ------------------------------------------------------------- nearby ----

def _deg(c):
    return F.radians(c)


def _metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points on the globe."""
    cosang = (F.sin(_deg(lat1)) * F.sin(_deg(lat2))
              + F.cos(_deg(lat1)) * F.cos(_deg(lat2)) * F.cos(_deg(lon1) - _deg(lon2)))
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosang))
    return F.round(F.degrees(F.acos(clamped)) * 60 * 1.1515 * 1609.344).cast("bigint")


def _cells(positions: DataFrame) -> DataFrame:
    """``positions`` with their 0.1-degree map cell."""
    return positions.select("user_id", "lat", "lon", (F.col("lat") * 10).cast("bigint").alias("cx"),
                            (F.col("lon") * 10).cast("bigint").alias("cy"))


def nearby_users(positions: DataFrame, radius: float = 10000.0, users: DataFrame | None = None) -> DataFrame:
    """Ordered pairs of users in the same 0.1-degree cell closer than
    ``radius`` metres. ``positions``: user_id, lat, lon (non-null). With ``users``
    (user_id), only the neighbours of these.

    A crowded cell (a city centre) is split into chunk pairs so its pairs
    are spread over many tasks."""
    cells = _cells(positions)
    a = cells.select(F.col("user_id"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), "cx", "cy")
    b = cells.select(F.col("user_id").alias("neighbour_id"), F.col("lat").alias("lat2"),
                     F.col("lon").alias("lon2"), "cx", "cy")
    if users is not None:
        a = a.join(users, "user_id", "left_semi")
    metres = _metres(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return (pair_within_groups(a, b, ["cx", "cy"], "user_id", "neighbour_id")
            .where(F.col("user_id") != F.col("neighbour_id"))
            .select("user_id", "neighbour_id", metres.alias("metres"))
            .where(F.col("metres") < radius))


def nearby_posts(positions: DataFrame, posts: DataFrame, likes: DataFrame, follows: DataFrame,
                 k: int = 100, radius: float = 10000.0, likers: int = 64, chunk_rows: int = 2000) -> DataFrame:
    """Card posts liked by a neighbour (as in ``nearby_users``) the user does not
    follow, for users who follow someone; ranked by like rows overall.

    The pairs of neighbours in a crowded cell grow with the square of its users. So each
    user first goes down the list of the cell's most liked posts, which names up to
    ``likers`` users of the cell for each post, and stops after ``k`` posts with a neighbour
    among them. Only users whose list stays open, because it ends or a post has more
    likers than are named, are paired with all their neighbours.
    """
    run = RunFolder(positions.sparkSession, "nearby_posts")
    followed = follows.select(F.col("follower_id").alias("user_id"), F.col("leader_id").alias("neighbour_id"))
    cell = ["cx", "cy"]
    places = run.write("places", _cells(positions).distinct())
    cards = card_posts(posts).select("post_id").join(like_counts(likes), "post_id")
    liked = run.write("liked", likes.select("user_id", "post_id").distinct().join(cards, "post_id")
                      .join(positions.select("user_id").distinct(), "user_id", "left_semi"))

    best = [F.col("likes").desc(), F.col("post_id")]
    here = liked.join(places, "user_id")
    head = top_k(here.select(*cell, "post_id", "likes").distinct(), cell, best, 2 * k + 1, "_at")
    named = top_k(here.join(head.select(*cell, "post_id", "_at"), [*cell, "post_id"]), [*cell, "post_id"],
                  [F.xxhash64("user_id", "post_id"), F.col("user_id"), F.col("lat"), F.col("lon")], likers + 1)
    lists = (named.groupBy(*cell, "post_id", "likes", "_at").agg(F.collect_list(F.struct("user_id", "lat", "lon")).alias("by"))
             .groupBy(*cell).agg(F.sort_array(F.collect_list(F.struct("_at", "post_id", "likes", "by"))).alias("head")))

    users = places.join(followed.select("user_id").distinct(), "user_id", "left_semi")
    there = places.select(F.col("user_id").alias("neighbour_id"), *cell)
    same_cell = (followed.join(there, "neighbour_id").join(users.select("user_id", *cell), ["user_id", *cell], "left_semi")
                 .groupBy("user_id", *cell).agg(F.collect_set("neighbour_id").alias("known")))
    chunks = users.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / chunk_rows).cast("int").alias("_s"))
    tasks = tasks_for(positions.sparkSession, users.count() * 2.0 * k)
    users = (users.join(same_cell, ["user_id", *cell], "left").join(chunks, cell)
             .withColumn("_c", F.pmod(F.xxhash64("user_id"), F.col("_s")).cast("int")).repartition(tasks, *cell, "_c"))
    lists = lists.join(chunks, cell).select(*cell, F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_c"), "head")

    def near(by: Column) -> Column:
        return ((by["user_id"] != F.col("user_id")) & (_metres(F.col("lat"), F.col("lon"), by["lat"], by["lon"]) < radius)
                & ~F.coalesce(F.array_contains("known", by["user_id"]), F.lit(False)))

    seen = F.transform(F.slice("head", 1, 2 * k), lambda p: F.struct(
        p["post_id"].alias("post_id"), p["likes"].alias("likes"), F.exists(F.slice(p["by"], 1, likers), near).alias("near"),
        (F.size(p["by"]) > likers).alias("more")))
    first = F.slice(F.filter("seen", lambda p: p["near"] | p["more"]), 1, k)
    whole = (F.size("first") == k) | (F.col("listed") <= 2 * k)
    found = run.write("found", users.join(lists, [*cell, "_c"]).select("user_id", F.size("head").alias("listed"), seen.alias("seen"))
                      .select("user_id", "listed", first.alias("first"))
                      .select("user_id", (whole & F.forall("first", lambda p: p["near"])).alias("settled"), "first"))
    open_users = found.where("not settled").select("user_id").distinct()
    settled = (found.join(open_users, "user_id", "left_anti").select("user_id", F.explode("first").alias("p"))
               .select("user_id", "p.post_id", "p.likes"))
    if not open_users.isEmpty():
        pairs = (nearby_users(positions, radius, open_users).join(followed, ["user_id", "neighbour_id"], "left_anti")
                 .select("user_id", "neighbour_id"))
        rest = pairs.join(liked.withColumnRenamed("user_id", "neighbour_id"), "neighbour_id").select("user_id", "post_id", "likes")
        settled = settled.unionByName(rest)
    # A user may have several positions.
    return top_k(settled.distinct(), ["user_id"], best, k).select("user_id", "post_id", "likes")


# ------------------------------------------------------ similar users ----

def similar_user_posts(similar: DataFrame, posts: DataFrame, likes: DataFrame, like_range=(5, 50),
                       k: int = 100) -> DataFrame:
    """Card posts of similar users with a like count in the inclusive range."""
    counted = (card_posts(posts).select("post_id", F.col("owner_id").alias("similar_id"))
               .join(like_counts(likes), "post_id").where(F.col("likes").between(*like_range)))
    similar = RunFolder(similar.sparkSession, "similar_user_posts").write("similar", similar.select("user_id", "similar_id"))
    pairs = similar.join(counted.groupBy("similar_id").agg(F.count(F.lit(1)).alias("n")), "similar_id").agg(F.sum("n")).first()[0] or 0
    # A user's posts go to one task once, which removes repeats and finds the best.
    cands = (similar.join(counted, "similar_id").select("user_id", "post_id", "likes")
             .repartition(tasks_for(similar.sparkSession, pairs), "user_id").distinct())
    return top_k(cands, ["user_id"], [F.col("likes").desc(), F.col("post_id")], k)


def similar_tag_posts(similar_tags: DataFrame, posts: DataFrame, likes: DataFrame, like_range=(5, 50),
                      k: int = 100) -> DataFrame:
    """For each tag, card posts carrying one of its similar tags."""
    tagged = (card_posts(posts).select("post_id", F.explode(F.array_distinct("tag_ids")).alias("via_tag_id"))
              .where(F.col("via_tag_id").isNotNull())
              .join(like_counts(likes), "post_id").where(F.col("likes").between(*like_range)))
    cands = (similar_tags.select("tag_id", F.col("other_id").alias("via_tag_id"))
             .join(tagged, "via_tag_id").select("tag_id", "post_id", "via_tag_id", "likes").distinct())
    return top_k(cands, ["tag_id"], [F.col("likes").desc(), F.col("post_id"), F.col("via_tag_id")], k)


def peer_liked_posts(similar: DataFrame, likes: DataFrame, min_peers: int = 2, k: int = 100) -> DataFrame:
    """Posts liked by a user's recommended users that the user has not liked;
    users need ``min_peers`` recommended users and a like of their own."""
    liked = likes.select("user_id", "post_id").distinct()
    peers = similar.select("user_id", F.col("similar_id").alias("peer_id"))
    users = (peers.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_peers)
             .join(liked.select("user_id").distinct(), "user_id", "left_semi").select("user_id"))
    lists = liked.select(F.col("user_id").alias("peer_id"), "post_id", F.lit(0).alias("score"))
    return best_listed(peers.join(users, "user_id", "left_semi"), lists, "peer_id", "user_id", "post_id", "score", k,
                       liked).select("user_id", "post_id")


# ----------------------------------------------------------- cold start ----

def gender_hot_posts(accounts: DataFrame, posts: DataFrame, likes: DataFrame, k: int = 200,
                     min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Most liked card posts by owner gender: segment 0 for 'f' owners (one
    post per owner), 1 for everyone else."""
    counted = (card_posts(posts).select("post_id", "owner_id")
               .join(like_counts(likes.where(is_real("user_id", min_id))), "post_id")
               .join(accounts.select(F.col("user_id").alias("owner_id"), norm_text("gender").alias("g")),
                     "owner_id", "left")
               .withColumn("segment", F.when(F.col("g") == "f", F.lit(0)).otherwise(F.lit(1))))
    seg0 = top_k(counted.where(F.col("segment") == 0), ["owner_id"], [F.col("likes").desc(), F.col("post_id")], 1)
    pool = seg0.unionByName(counted.where(F.col("segment") == 1))
    return top_k(pool, ["segment"], [F.col("likes").desc(), F.col("post_id")], k) \
        .select("segment", "post_id", "likes")


def tag_good_posts(posts: DataFrame, likes: DataFrame, min_posts: int = 100, skip: int = 10,
                   k: int = 50) -> DataFrame:
    """For each tag on more than ``min_posts`` posts, its liked card posts
    ranked ``skip + 1`` to ``skip + k`` by like rows."""
    post_tags = posts.select("post_id", "type", F.explode(F.array_distinct("tag_ids")).alias("tag_id")) \
        .where(F.col("tag_id").isNotNull())
    hot = (post_tags.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > min_posts)
           .select("tag_id"))
    cands = (post_tags.where(F.col("type") == "card").join(hot, "tag_id", "left_semi")
             .join(like_counts(likes), "post_id"))
    ranked = top_k(cands, ["tag_id"], [F.col("likes").desc(), F.col("post_id")], skip + k, rank_col="rank")
    return ranked.where(F.col("rank") > skip).select("tag_id", "post_id", "rank", "likes")


# ------------------------------------------------------------ trending ----

def owner_tiers(follows: DataFrame) -> DataFrame:
    """Owner tier by distinct followers: L 1-99, M 100-499, H 500+."""
    n = follows.groupBy(F.col("leader_id").alias("owner_id")).agg(F.count(F.lit(1)).alias("nf"))
    tier = F.when(F.col("nf") >= 500, "H").when(F.col("nf") >= 100, "M").otherwise("L")
    return n.select("owner_id", tier.alias("tier"))


def class_counts(posts: DataFrame, likes: DataFrame, follows: DataFrame) -> DataFrame:
    """Like rows per card post split by liker class: 'F' for followers of the
    owner, 'N' for everyone else. Inputs are already cut to the run window;
    owners without followers are left out."""
    tiers = owner_tiers(follows)
    cards = card_posts(posts).select("post_id", "owner_id").join(tiers, "owner_id")
    fol = follows.select(F.col("leader_id").alias("owner_id"), F.col("follower_id").alias("user_id"),
                         F.lit(True).alias("is_f"))
    return (likes.select("user_id", "post_id").join(cards, "post_id")
            .join(fol, ["owner_id", "user_id"], "left")
            .groupBy("owner_id", "tier", "post_id")
            .agg(F.count(F.when(F.col("is_f").isNotNull(), 1)).alias("n_f"),
                 F.count(F.when(F.col("is_f").isNull(), 1)).alias("n_o")))


def surprise(n, base: float = 3.0):
    return F.when(n >= 1, (n + 1) * F.log((n + 1) / F.lit(base))).otherwise(F.lit(0.0))


def hot_post_scores(counts: DataFrame, decay: float = 8.0, half_life: float = 8.0,
                    base: float = 3.0) -> DataFrame:
    """Best card post per owner by follower and non-follower like surprise,
    ``sum((n + 1) * ln((n + 1) / base))`` over the classes with likes, with
    an exponential time decay. A post without any like in the run is not
    trending, however low the score of the owner's other posts is."""
    scored = counts.withColumn("score", surprise(F.col("n_f"), base) + surprise(F.col("n_o"), base))
    best = top_k(scored, ["owner_id"], [F.col("score").desc(), F.col("post_id")], 1)
    factor = math.exp(-math.log(2) * abs(decay) / half_life)
    return best.select("owner_id", "tier", "post_id", "score", (F.col("score") * factor).alias("decayed"))


def hot_posts_by_category(scores: DataFrame, posts: DataFrame, topics: DataFrame, k: int = 200) -> DataFrame:
    """Trending posts rolled up to the parent categories of their tags."""
    parents = topics.where((F.col("kind") == "tag") & F.col("parent_id").isNotNull()) \
        .select(F.col("topic_id").alias("tag_id"), "parent_id")
    tagged = (posts.select("post_id", F.explode(F.array_distinct("tag_ids")).alias("tag_id"))
              .join(scores.select("post_id", "owner_id", "decayed"), "post_id")
              .join(parents, "tag_id"))
    return top_k(tagged, ["parent_id"], [F.col("decayed").desc(), F.col("post_id"), F.col("tag_id")], k) \
        .select("parent_id", "tag_id", "post_id", "owner_id", "decayed")


def trending_window(posts: DataFrame, likes: DataFrame, end_day: str, hours: int = 12):
    """Posts created and likes made in the ``hours`` before UTC midnight."""
    end = utc_instant(end_day)
    start = utc_instant(end_day, -hours)
    p = posts.where((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))
    lk = likes.where((F.col("liked_at") >= ts_lit(start)) & (F.col("liked_at") < ts_lit(end)))
    return p, lk


def class_maxima(counts: DataFrame) -> DataFrame:
    """Largest per-post like count per (owner, class) in one run."""
    f = counts.where(F.col("n_f") >= 1).groupBy("owner_id").agg(F.max("n_f").alias("m")) \
        .select("owner_id", F.lit("F").alias("class"), "m")
    o = counts.where(F.col("n_o") >= 1).groupBy("owner_id").agg(F.max("n_o").alias("m")) \
        .select("owner_id", F.lit("N").alias("class"), "m")
    return f.unionByName(o)


def like_high_water_step(state: DataFrame | None, maxima: DataFrame, base: int = 3) -> DataFrame:
    """One run of the high-water state: per (owner, class) with likes this
    run, ``greatest(run max, stored or base)``; other keys keep their value."""
    run = maxima.select("owner_id", "class", F.col("m").cast("bigint").alias("m"))
    if state is None:
        return run.select("owner_id", "class", F.greatest("m", F.lit(base).cast("bigint")).alias("max_likes"))
    merged = state.join(run, ["owner_id", "class"], "full")
    value = F.when(F.col("m").isNull(), F.col("max_likes")).otherwise(
        F.greatest(F.col("m"), F.coalesce(F.col("max_likes"), F.lit(base).cast("bigint"))))
    return merged.select("owner_id", "class", value.alias("max_likes"))


def home_feed(lists: dict[str, DataFrame], posts: DataFrame, likes: DataFrame, k: int = 50) -> DataFrame:
    """One feed per user from several recommended lists (user_id, post_id, likes): posts on more lists
    first, then those with the best place on any. Deleted, own and already liked posts are left out."""
    placed = None
    for name, rows in lists.items():
        w = Window.partitionBy("user_id").orderBy(F.col("likes").desc(), "post_id")
        one = rows.select("user_id", "post_id", F.row_number().over(w).alias("at"), F.lit(name).alias("list"))
        placed = one if placed is None else placed.unionByName(one)
    merged = placed.groupBy("user_id", "post_id").agg(F.sort_array(F.collect_set("list")).alias("lists"), F.min("at").alias("best_place"))
    shown = (merged.join(posts.where("not is_deleted").select("post_id", "owner_id"), "post_id")
             .where(F.col("owner_id") != F.col("user_id")).join(likes.select("user_id", "post_id"), ["user_id", "post_id"], "left_anti"))
    return (top_k(shown, ["user_id"], [F.size("lists").desc(), F.col("best_place"), F.col("post_id")], k, "place")
            .select("user_id", "place", "post_id", "lists", "best_place"))


# ------------------------------------------------------------------ ALS ----

def als_training_ratings(likes: DataFrame, posts: DataFrame, accounts: DataFrame, min_likes: int = 5,
                         min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Distinct real likes on posts with ``min_likes`` distinct real likers,
    both sides gendered 'f' or 'm', no self-likes; rating 1.0."""
    real = likes.where(is_real("user_id", min_id)).select("user_id", "post_id").distinct()
    popular = real.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_likes)
    gendered = accounts.where(norm_text("gender").isin("f", "m")).select("user_id")
    return (real.join(popular.select("post_id"), "post_id", "left_semi")
            .join(gendered, "user_id", "left_semi")
            .join(posts.select("post_id", "owner_id"), "post_id")
            .join(gendered.withColumnRenamed("user_id", "owner_id"), "owner_id", "left_semi")
            .where(F.col("owner_id") != F.col("user_id"))
            .select("user_id", "post_id", F.lit(1.0).alias("rating")))


def als_candidates(likes: DataFrame, posts: DataFrame, min_likes: int = 5,
                   min_id: int = REAL_USER_MIN_ID, users: DataFrame | None = None,
                   items: DataFrame | None = None,
                   match: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Popular posts carrying a tag the user has used on their own posts, for
    every user with a like.

    ``users`` (keyed by ``user_id``) and ``items`` (keyed by ``post_id``)
    optionally limit the candidates to their ids; their other columns are
    carried into every candidate row, which lets a scorer attach per-user
    and per-post data before the pairs are expanded. A scorer that needs only
    some of the pairs can ``match`` the users and posts of each ``tag_id`` itself.

    Users meet posts through a join on tag, split for crowded tags. A pair
    that shares several tags is kept only from its smallest shared tag, so
    each (user, post) comes out once without a shuffle to remove repeats.
    """
    real = likes.where(is_real("user_id", min_id)).select("user_id", "post_id").distinct()
    popular = real.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_likes)
    tag_sets = posts.select("post_id", "owner_id",
                            F.array_distinct(F.filter("tag_ids", lambda x: x.isNotNull())).alias("tags"))
    likers = likes.select("user_id").distinct()
    user_tags = (tag_sets.select(F.col("owner_id").alias("user_id"), F.explode("tags").alias("tag_id"))
                 .join(likers, "user_id", "left_semi")
                 .groupBy("user_id").agg(F.array_sort(F.collect_set("tag_id")).alias("utags")))
    if users is not None:
        user_tags = user_tags.join(users, "user_id")
    by_user = user_tags.select("*", F.explode("utags").alias("tag_id"))
    # each post row carries its tags smaller than the join tag (few, since
    # posts carry few tags)
    sorted_tags = F.array_sort("tags")
    by_post = (tag_sets.join(popular.select("post_id"), "post_id", "left_semi")
               .select("post_id", F.posexplode(sorted_tags).alias("i", "tag_id"), sorted_tags.alias("ptags"))
               .select("post_id", "tag_id", F.slice("ptags", 1, F.col("i")).alias("smaller")))
    if items is not None:
        by_post = by_post.join(items, "post_id")
    if match is not None:
        return match(by_user.drop("utags"), by_post.drop("smaller"))
    pairs = pair_within_groups(by_user, by_post, ["tag_id"], "user_id", "post_id")
    first_shared = (F.size("smaller") == 0) | ~F.arrays_overlap("utags", "smaller")
    extra = [c for c in pairs.columns if c not in ("user_id", "post_id", "tag_id", "utags", "smaller")]
    return pairs.where(first_shared).select("user_id", "post_id", *extra)


def dense_index(ids: DataFrame, col: str, out: str) -> DataFrame:
    """Map the distinct values of ``col`` to dense 0-based integers in their order."""
    return numbered(ids.select(col).distinct(), [F.col(col)], out).select(col, F.col(out).cast("int").alias(out))


def als_factors(ratings: DataFrame, rank: int = 10, iterations: int = 10, reg: float = 0.1,
                seed: int = 7, implicit: bool = False, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on (user_id, post_id, rating) and return the factor
    tables ``(user_id, uf)`` and ``(post_id, pf)``. With ``implicit`` a pair without a
    rating counts as weak dislike, which suits ratings that only tell of likes; a like
    then weighs ``1 + alpha`` times as much as a missing one.

    ALS needs 32-bit ids, so users and posts are mapped to dense indexes
    first and mapped back afterwards.
    """
    from pyspark.ml.recommendation import ALS
    users = dense_index(ratings, "user_id", "u")
    items = dense_index(ratings, "post_id", "i")
    train = ratings.join(users, "user_id").join(items, "post_id").select("u", "i", "rating")
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="u", itemCol="i",
              ratingCol="rating", coldStartStrategy="drop", seed=seed, implicitPrefs=implicit, alpha=alpha)
    model = als.fit(train)
    uf = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("uf")).join(users, "u")
    pf = model.itemFactors.select(F.col("id").alias("i"), F.col("features").alias("pf")).join(items, "i")
    return uf.select("user_id", "uf"), pf.select("post_id", "pf")


def als_post_recs(ratings: DataFrame, likes: DataFrame, posts: DataFrame, min_likes: int = 5,
                  rank: int = 10, iterations: int = 10, reg: float = 0.1, min_score: float = 0.5,
                  k: int = 100, seed: int = 7, alpha: float = 40.0) -> DataFrame:
    """Fit ALS on the ratings and score the tag-matched candidates; top ``k``
    per user with score at least ``min_score``.

    Ratings only tell of likes, so posts that a user did not like count as weak
    dislikes (``alpha`` as in ``als_factors``). Scores near 1 mean a likely like.

    The factor vectors join the two small sides, and the users and posts of a tag
    are multiplied as matrices, of which only each user's best pairs become rows.
    Users and posts unseen in training have no factors and get no recommendations.
    """
    uf, pf = als_factors(ratings, rank, iterations, reg, seed, implicit=True, alpha=alpha)

    def best_of_tag(users: pa.Table, items: pa.Table) -> pa.Table:
        return _best_products(users, items, k, min_score)

    def match(by_user: DataFrame, by_post: DataFrame) -> DataFrame:
        on = ["tag_id", "_ca", "_cb"]
        users, items = paired_chunks(by_user, by_post, ["tag_id"], "user_id", "post_id")
        return (users.groupBy(*on).cogroup(items.groupBy(*on))
                .applyInArrow(best_of_tag, "user_id long, post_id long, score double"))

    scored = als_candidates(likes, posts, min_likes, users=uf, items=pf, match=match)
    # A pair may share several tags.
    out = scored.select("user_id", "post_id", F.round("score", 6).alias("score")).where(F.col("score") >= min_score).distinct()
    return top_k(out, ["user_id"], [F.col("score").desc(), F.col("post_id")], k)


def _best_products(users: pa.Table, items: pa.Table, k: int, least: float) -> pa.Table:
    """Each user's ``k`` largest products with the items, if they reach ``least``. Those within
    a rounding error of either bound come too."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(users) and len(items):
        u, v = (np.stack(t[c].to_numpy()).astype(np.float32) for t, c in ((users, "uf"), (items, "pf")))
        user_ids, post_ids = users["user_id"].to_numpy(), items["post_id"].to_numpy()
        rows = max(1, 2_000_000 // len(v))
        for first in range(0, len(u), rows):
            some = u[first:first + rows]
            # One column after the other, so that a pair has the same score in every tag.
            scores = some[:, :1] * v[:, 0]
            for j in range(1, v.shape[1]):
                scores += some[:, j:j + 1] * v[:, j]
            bound = np.full((len(some), 1), least)
            if len(v) > k:
                bound = np.maximum(bound, np.partition(scores, len(v) - k, axis=1)[:, len(v) - k, None])
            row, column = np.nonzero(scores >= bound - 2e-6)
            found.append((user_ids[first + row], post_ids[column], scores[row, column].astype(float)))
    return pa.table(dict(zip(("user_id", "post_id", "score"), map(np.concatenate, zip(*found)))))


# --------------------------------------------------------------- counts ----

def post_like_counts(likes: DataFrame, listed: DataFrame) -> DataFrame:
    """Like rows of each listed post, ascending by count; posts without likes
    are absent."""
    return (likes.join(listed.select("post_id"), "post_id", "left_semi")
            .groupBy("post_id").agg(F.count(F.lit(1)).alias("likes")).orderBy("likes", "post_id"))


def approx_post_likers(likes: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct likers per post and local day.

    Uses HLL sketches, which stay small for the many posts with few likers
    and can be merged across days for wider dashboards.
    """
    from pulsegraph.functions.common import local_date
    return (likes.groupBy("post_id", local_date("liked_at").alias("day"))
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
            .select("post_id", "day", F.hll_sketch_estimate("sk").alias("likers")))


def followee_like_lists(follows: DataFrame, likes: DataFrame, k: int = 20,
                        min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """For every real user who follows someone, up to ``k`` posts liked by
    their followees and not by them, by number of liking followees."""
    f = follows.where(is_real("follower_id", min_id)).select(
        F.col("follower_id").alias("user_id"), F.col("leader_id").alias("followee"))
    liked = likes.select("user_id", "post_id").distinct()
    return top_shared(f, liked.withColumnRenamed("user_id", "followee"), "followee", "user_id", "post_id", k, "n", liked)


def pack_post_lists(ranked: DataFrame, run: int) -> DataFrame:
    """One row per user with the ordered post list and the run number."""
    s = ranked.select("user_id", F.struct((-F.col("n")).alias("o"), "post_id").alias("s"))
    return (s.groupBy("user_id").agg(F.sort_array(F.collect_list("s")).alias("_s"))
            .select("user_id", F.transform("_s", lambda x: x["post_id"]).alias("posts"),
                    F.lit(run).alias("run")))
