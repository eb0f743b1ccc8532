"""Follow graph: who-to-follow recommenders, profiles, components, PageRank.

Edges are ``(leader_id, follower_id)``: the follower follows the leader.
Pair counts are built by a self-join on the follower and aggregated with
map-side partial counts; a follower who follows very many leaders is split
into chunk pairs so that no task enumerates all of that follower's pairs. Per-user top-k cuts use ranked lists joined on
``(group, rank)`` so no user ever meets a whole large group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.common import (REAL_USER_MIN_ID, age_at, is_real,
                                         pair_within_groups, ranked_head, strict_gender, top_k)
from pulsegraph.functions.graph import connected_components
from pulsegraph.functions.shared_keys import best_listed, top_shared
from pulsegraph.functions.state import RoundStore


# ------------------------------------------------------------ pairs ----

def common_follower_pairs(follows: DataFrame, leaders: DataFrame) -> DataFrame:
    """Ordered pairs of different ``leaders`` with their common-follower count.

    ``follows`` are distinct (leader_id, follower_id) pairs; ``leaders`` has a
    ``user_id`` column. Pairs with no common follower are absent.
    """
    e = follows.join(leaders.withColumnRenamed("user_id", "leader_id"), "leader_id", "left_semi")
    a = e.select(F.col("follower_id"), F.col("leader_id").alias("a"))
    b = e.select(F.col("follower_id"), F.col("leader_id").alias("b"))
    return (pair_within_groups(a, b, ["follower_id"], "a", "b").where(F.col("a") != F.col("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))


def closest_leaders(follows: DataFrame, leaders: DataFrame, k: int) -> DataFrame:
    """The ``k`` first pairs (a, b, common) of ``common_follower_pairs`` for each leader ``a``, by common
    followers and then by ``b``. A follower of very many leaders does not pair them all."""
    e = follows.join(leaders.withColumnRenamed("user_id", "leader_id"), "leader_id", "left_semi")
    return top_shared(e.select("follower_id", F.col("leader_id").alias("a")),
                      e.select("follower_id", F.col("leader_id").alias("b")), "follower_id", "a", "b", k, "common", itself=False)


def similar_users(follows: DataFrame, active: DataFrame, k: int = 200) -> DataFrame:
    """For each active leader, the ``k`` active leaders sharing most followers."""
    ranked = closest_leaders(follows, active, k)
    return ranked.select(F.col("a").alias("user_id"), F.col("b").alias("similar_id"), "common")


def also_followed(follows: DataFrame, active: DataFrame, dislikes: DataFrame,
                  max_followers: int = 500, min_common: int = 5, pair_k: int = 200,
                  k: int = 200, min_id: int = REAL_USER_MIN_ID, users: DataFrame | None = None) -> DataFrame:
    """Who-to-follow from leaders followed together.

    Leaders: active, with at most ``max_followers`` followers. Pairs of them
    with at least ``min_common`` common followers, ``pair_k`` per leader. A
    real user gets the neighbours of their followees scored by the largest
    pair count, minus self, already followed and disliked; top ``k``. With
    ``users`` (user_id), lists are made for these users only.
    """
    follower_counts = follows.groupBy("leader_id").agg(F.count(F.lit(1)).alias("nf"))
    leaders = (active.join(follower_counts.where(F.col("nf") <= max_followers)
                           .select(F.col("leader_id").alias("user_id")), "user_id", "left_semi"))
    pairs = closest_leaders(follows, leaders, pair_k).where(F.col("common") >= min_common)
    user_followees = (follows.where(is_real("follower_id", min_id))
                      .select(F.col("follower_id").alias("user_id"), F.col("leader_id").alias("a")))
    if users is not None:
        user_followees = user_followees.join(users, "user_id", "left_semi")
    pair = ["user_id", "candidate_id"]
    known = (follows.select(F.col("follower_id").alias("user_id"), F.col("leader_id").alias("candidate_id"))
             .unionByName(dislikes.select(*pair))
             .unionByName(user_followees.select("user_id", F.col("user_id").alias("candidate_id")).distinct()))
    lists = pairs.select("a", F.col("b").alias("candidate_id"), F.col("common").cast("bigint").alias("score"))
    return best_listed(user_followees, lists, "a", "user_id", "candidate_id", "score", k, known)


def mutual_follows(follow_edges: DataFrame) -> DataFrame:
    """Distinct ordered pairs (a, b), a != b, that follow each other."""
    e = (follow_edges.select(F.col("follower_id").alias("a"), F.col("leader_id").alias("b"))
         .where(F.col("a") != F.col("b")).distinct())
    rev = e.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return e.join(rev, ["a", "b"], "left_semi")


# -------------------------------------------------------- components ----

def mutual_components(follow_edges: DataFrame, run_id: str | None = None) -> DataFrame:
    """Connected components of the mutual-follow graph, labelled by the
    smallest member id."""
    pairs = mutual_follows(follow_edges)
    comp = connected_components(pairs, "mutual_components", run_id)
    return comp.select(F.col("v").alias("user_id"), F.col("label").alias("component"))


def component_candidates(follows: DataFrame, components: DataFrame, active: DataFrame,
                         dislikes: DataFrame, max_following: int = 5000, k: int = 200,
                         min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Suggest users followed by members of the user's mutual-follow component.

    Candidates are ranked once per component by follower count, only as far
    down as some member can use; each user takes the first ``k`` plus as many
    as they exclude (self, followed, disliked) through an equi-join on
    (component, rank), so a large component never pairs all members with all
    candidates.
    """
    following = follows.groupBy("follower_id").agg(F.count(F.lit(1)).alias("nfollowing"))
    sources = (components.join(following.where(F.col("nfollowing") <= max_following)
                               .select(F.col("follower_id").alias("user_id")), "user_id", "left_semi"))
    followers = follows.groupBy("leader_id").agg(F.count(F.lit(1)).alias("followers"))
    comp_cands = (sources.join(follows.withColumnRenamed("follower_id", "user_id"), "user_id")
                  .select("component", F.col("leader_id").alias("candidate_id")).distinct()
                  .join(active.withColumnRenamed("user_id", "candidate_id"), "candidate_id", "left_semi")
                  .join(followers.withColumnRenamed("leader_id", "candidate_id"), "candidate_id"))
    users = components.where(is_real("user_id", min_id))
    exclusions = (users.select("user_id", F.col("user_id").alias("candidate_id"))
                  .unionByName(follows.select(F.col("follower_id").alias("user_id"),
                                              F.col("leader_id").alias("candidate_id")))
                  .unionByName(dislikes.select("user_id", "candidate_id")).distinct())
    user_excl = (exclusions.join(users, "user_id")
                 .join(comp_cands.select("component", "candidate_id"), ["component", "candidate_id"], "left_semi")
                 .groupBy("user_id").agg(F.count(F.lit(1)).alias("nexcl")))
    per_user = (users.join(user_excl, "user_id", "left")
                .select("user_id", "component", (F.lit(k) + F.coalesce("nexcl", F.lit(0))).alias("need")))
    order = [F.col("followers").desc(), F.col("candidate_id")]
    need = per_user.groupBy("component").agg(F.max("need").alias("need"))
    ranked = ranked_head(comp_cands, ["component"], order, need, rank_col="crank")
    wanted = per_user.select("user_id", "component", F.explode(F.sequence(F.lit(1), F.col("need"))).alias("crank"))
    picks = (wanted.join(ranked, ["component", "crank"])
             .join(exclusions, ["user_id", "candidate_id"], "left_anti"))
    return top_k(picks, ["user_id"], [F.col("followers").desc(), F.col("candidate_id")], k) \
        .select("user_id", "candidate_id", F.col("followers").cast("bigint"))


# ---------------------------------------------------------- profiles ----

def follow_ratio(follows: DataFrame) -> DataFrame:
    """(following + 1) / (followers + 1) for users who have both."""
    following = follows.groupBy(F.col("follower_id").alias("user_id")).agg(F.count(F.lit(1)).alias("ning"))
    followers = follows.groupBy(F.col("leader_id").alias("user_id")).agg(F.count(F.lit(1)).alias("ners"))
    return following.join(followers, "user_id").select(
        "user_id", ((F.col("ning") + 1) / (F.col("ners") + 1)).alias("ratio"))


def user_top_tags(posts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tags used most on a user's posts (every element counts; ties
    by smaller id), then sorted as strings."""
    uses = (posts.select(F.col("owner_id").alias("user_id"), F.explode("tag_ids").alias("tag_id"))
            .where(F.col("tag_id").isNotNull())
            .groupBy("user_id", "tag_id").agg(F.count(F.lit(1)).alias("n")))
    top = top_k(uses, ["user_id"], [F.col("n").desc(), F.col("tag_id")], k)
    return top.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.col("tag_id").cast("string"))).alias("top_tags"))


def user_profile(accounts: DataFrame, follow_edges: DataFrame, posts: DataFrame,
                 as_of: str = "2025-07-01", min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """One row per real account: gender, city, age, follow ratio, top tags."""
    follows = follow_edges.select("leader_id", "follower_id").distinct()
    base = accounts.where(is_real("user_id", min_id)).select(
        "user_id", strict_gender("gender").alias("gender"), "city",
        age_at("birthday", as_of).alias("age"))
    return (base.join(follow_ratio(follows), "user_id", "left")
            .join(user_top_tags(posts.where(is_real("owner_id", min_id))), "user_id", "left")
            .select("user_id", "gender", "city", "age", "ratio",
                    F.coalesce("top_tags", F.array().cast("array<string>")).alias("top_tags")))


def followee_profile(follow_edges: DataFrame, profile: DataFrame, k: int = 5,
                     min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Per follower and followee gender: mean age, mean ratio and the ``k``
    most common top tags of the followees."""
    follows = (follow_edges.where(is_real("follower_id", min_id))
               .select(F.col("follower_id").alias("user_id"), F.col("leader_id").alias("followee"))
               .distinct())
    p = profile.where(F.col("gender").isNotNull()).select(
        F.col("user_id").alias("followee"), F.col("gender").alias("followee_gender"),
        "age", "ratio", "top_tags")
    joined = follows.join(p, "followee")
    means = joined.groupBy("user_id", "followee_gender").agg(
        F.coalesce(F.avg(F.when(F.col("age") != -1, F.col("age"))), F.lit(0.0)).alias("mean_age"),
        F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("mean_ratio"))
    tag_counts = (joined.select("user_id", "followee_gender", F.explode("top_tags").alias("tag"))
                  .groupBy("user_id", "followee_gender", "tag").agg(F.count(F.lit(1)).alias("n")))
    top = top_k(tag_counts, ["user_id", "followee_gender"], [F.col("n").desc(), F.col("tag")], k)
    tags = top.groupBy("user_id", "followee_gender").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("nn"), "tag"))).alias("_t"))
    tags = tags.select("user_id", "followee_gender", F.transform("_t", lambda s: s["tag"]).alias("tags"))
    return (means.join(tags, ["user_id", "followee_gender"], "left")
            .select("user_id", "followee_gender", "mean_age", "mean_ratio",
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags")))


def rerank_users(candidates: DataFrame, profile: DataFrame, followee_prof: DataFrame,
                 penalty: float = 10.0, k: int = 100) -> DataFrame:
    """Re-rank (user_id, candidate_id) by distance to the profile of the
    user's followees of the user's own gender."""
    me = profile.where(F.col("gender").isNotNull()).select("user_id", F.col("gender").alias("ug"))
    fp = followee_prof.select("user_id", F.col("followee_gender").alias("ug"),
                              "mean_age", "mean_ratio", F.col("tags").alias("ptags"))
    cand_prof = profile.select(F.col("user_id").alias("candidate_id"), F.col("gender").alias("cg"),
                               F.col("age").alias("cage"), F.col("ratio").alias("cratio"),
                               F.col("top_tags").alias("ctags"))
    joined = (candidates.select("user_id", "candidate_id").distinct()
              .join(me, "user_id").join(fp, ["user_id", "ug"])
              .join(cand_prof, "candidate_id", "left"))
    age = F.when(F.col("cage").isNull() | (F.col("cage") == -1), F.lit(22)).otherwise(F.col("cage"))
    ratio = F.coalesce("cratio", F.lit(0.0))
    shared = F.size(F.array_intersect(F.coalesce("ctags", F.array().cast("array<string>")), "ptags"))
    dist = (0.1 * F.abs(age - F.col("mean_age")) + 0.5 * F.abs(ratio - F.col("mean_ratio"))
            + 5 - shared + F.when((F.col("ug") == "m") & (F.col("cg") == "m"), F.lit(penalty)).otherwise(0.0))
    scored = joined.select("user_id", "candidate_id", dist.alias("distance"))
    return top_k(scored, ["user_id"], [F.col("distance"), F.col("candidate_id")], k)


# ---------------------------------------------------------- pagerank ----

def pagerank(follow_edges: DataFrame, tol: float = 1e-4, reset: float = 0.15,
             run_id: str | None = None, max_rounds: int = 500,
             steps_per_round: int = 8) -> DataFrame:
    """Unnormalised PageRank over follower -> leader edges.

    ``r(v) = reset + (1 - reset) * sum(r(u) / outdegree(u))`` iterated until
    no rank changes by more than ``tol`` in one step. Each round chains
    ``steps_per_round`` steps into one job and writes the ranks to the
    shared state folder, which cuts the lineage and lets a restarted run
    resume, so a lost executor costs at most one round.

    The last steps of a round show which way the ranks are heading, and the next
    round starts from there. That takes about a third of the steps, and only steps
    decide when the ranks are good enough.
    """
    edges = (follow_edges.select(F.col("follower_id").alias("src"), F.col("leader_id").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct()
    # One row for each vertex, kept where its rank is summed up, so a step only
    # shuffles the shares. A vertex also lists itself, which hands on its own rank.
    parts = int(follow_edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (edges.unionByName(vertices.select(F.col("v").alias("src"), F.col("v").alias("dst"))).repartition(parts, "src")
            .groupBy("src").agg(F.collect_list("dst").alias("near")).sortWithinPartitions("src").cache())
    store = RoundStore(follow_edges.sparkSession, "pagerank", run_id, edges)
    last = store.last_complete()
    n = last or 0
    ranks = store.read(n) if last is not None else store.write(0, vertices.withColumn("rank", F.lit(reset)))
    try:
        while True:
            if n:
                delta, start = _headed_for(ranks)
                if delta is None or delta <= tol:
                    return ranks.select(F.col("v").alias("user_id"), "rank")
                ranks = ranks.select("v", start.alias("rank"))
            if n >= max_rounds:
                raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
            # one job per round: the round's steps are chained lazily and the
            # result is written once, which also cuts the lineage
            for left in reversed(range(steps_per_round)):
                ranks = _rank_step(near, ranks, reset, max(0, len(_BEFORE) - left))
            n += steps_per_round
            ranks = store.write(n, ranks)
    finally:
        near.unpersist()


# A vertex's rank one, two and three steps before.
_BEFORE = ("before_1", "before_2", "before_3")


def _rank_step(near: DataFrame, ranks: DataFrame, reset: float, keep: int) -> DataFrame:
    """The ranks one step later, with those of the ``keep`` steps before."""
    earlier = ["rank", *_BEFORE][:keep]
    own = F.col("v") == F.col("src")
    shares = (near.join(ranks.withColumnRenamed("v", "src"), "src")
              .select("src", F.try_divide("rank", F.size("near") - 1).alias("share"), *earlier, F.explode("near").alias("v")))
    kept = [F.max(F.when(own, F.col(c))).alias(name) for c, name in zip(earlier, _BEFORE)]
    summed = shares.groupBy("v").agg(F.sum(F.when(own, 0.0).otherwise(F.col("share"))).alias("s"), *kept)
    return summed.select("v", (F.lit(reset) + (1 - reset) * F.col("s")).alias("rank"), *_BEFORE[:keep])


def _headed_for(ranks: DataFrame) -> tuple[float | None, Column]:
    """The largest change in the last step, and the mix of the last three ranks whose
    changes cancel out best (reduced rank extrapolation)."""
    known = ["rank", *(c for c in _BEFORE if c in ranks.columns)]
    changes = [F.col(a) - F.col(b) for a, b in zip(known, known[1:])]
    products = [F.sum(a * b) for a in changes for b in changes]
    delta, *sums = ranks.agg(F.max(F.abs(changes[0])), *products).first()
    if delta is None:
        return None, F.col("rank")
    g = np.array(sums).reshape(len(changes), len(changes))
    mix = np.linalg.lstsq(g[1:, 1:] - g[1:, :1] - g[:1, 1:] + g[0, 0], g[0, 0] - g[1:, 0], rcond=1e-12)[0]
    weights = [1 - mix.sum(), *mix]
    return delta, sum((F.col(c) * float(w) for c, w in zip(known[1:], weights[1:])), F.col("rank") * float(weights[0]))


# ------------------------------------------------------- monitoring ----

def published_rec_audit(lists: DataFrame, follows: DataFrame, dislikes: DataFrame) -> DataFrame:
    """Published suggestions that should never be shown: one row per user, candidate and
    ``reason`` ('self', 'followed', 'disliked'), with the candidate's first ``position``.

    Only follows and dislikes from before a list was published count. They are looked up with semi
    joins on the pair, so neither repeats nor a popular candidate add rows or meet in one task.
    """
    shown = (lists.select("user_id", "published_at", F.posexplode("candidates").alias("i", "candidate_id"))
             .where(F.col("candidate_id").isNotNull())
             .groupBy("user_id", "candidate_id", "published_at").agg((F.min("i") + 1).cast("int").alias("position")))

    def known(pairs: DataFrame, at: str, reason: str) -> DataFrame:
        pair = (F.col("user_id") == F.col("_u")) & (F.col("candidate_id") == F.col("_c"))
        return shown.join(pairs, pair & (F.col(at) < F.col("published_at")), "left_semi").withColumn("reason", F.lit(reason))

    followed = follows.select(F.col("follower_id").alias("_u"), F.col("leader_id").alias("_c"), "followed_at")
    disliked = dislikes.select(F.col("user_id").alias("_u"), F.col("candidate_id").alias("_c"), "logged_at")
    found = (shown.where("user_id = candidate_id").withColumn("reason", F.lit("self"))
             .unionByName(known(followed, "followed_at", "followed")).unionByName(known(disliked, "logged_at", "disliked")))
    return found.select("user_id", "candidate_id", "reason", "position")


def join_published_recs(lists: DataFrame, accounts: DataFrame, attribute: str = "gender") -> DataFrame:
    """Published lists as they are, with an attribute of the user who sees them; lists of
    users without an account are left out."""
    return lists.select("user_id", "candidates").join(accounts.select("user_id", attribute), "user_id")


def rec_hit_rate(recs: DataFrame, actions: DataFrame) -> DataFrame:
    """Share of each user's distinct recommendations they acted on; only users
    present in both inputs. Both inputs are (user_id, item_id)."""
    r = recs.select("user_id", "item_id").distinct()
    a = actions.select("user_id", "item_id").distinct()
    r = r.join(a.select("user_id").distinct(), "user_id", "left_semi")
    hit = r.join(a.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left")
    return (hit.groupBy("user_id").agg(F.count(F.col("hit")).alias("hits"), F.count(F.lit(1)).alias("n"))
            .withColumn("precision", F.col("hits") / F.col("n")))


def rec_hit_histograms(hit_rate: DataFrame, actions: DataFrame, users: DataFrame) -> DataFrame:
    """Users by hits, by distinct items acted on, and by (gender, hits)."""
    by_hits = hit_rate.groupBy(F.col("hits").alias("value")).agg(F.count(F.lit(1)).alias("users")) \
        .select(F.lit("hits").alias("kind"), F.lit(None).cast("string").alias("gender"), "value", "users")
    acted = (actions.join(hit_rate.select("user_id"), "user_id", "left_semi")
             .select("user_id", "item_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("value"))
             .groupBy("value").agg(F.count(F.lit(1)).alias("users"))
             .select(F.lit("acted_items").alias("kind"), F.lit(None).cast("string").alias("gender"),
                     "value", "users"))
    g = users.select("user_id", strict_gender("gender").alias("gender"))
    by_gender = (hit_rate.join(g, "user_id", "left").groupBy("gender", F.col("hits").alias("value"))
                 .agg(F.count(F.lit(1)).alias("users"))
                 .select(F.lit("gender_hits").alias("kind"), "gender", "value", "users"))
    return by_hits.unionByName(acted).unionByName(by_gender)
