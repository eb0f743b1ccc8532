"""Phones and chat: device cross-tabs, chat rates and a cleaned chat corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.common import norm_text, phone_model, screen_size, strict_gender

LISTED_MODELS = ("Mi6", "iPhone7", "P20Pro")
FEATURES = ("following", "followers", "likes", "posts")

# Characters dropped from chat text: white space, brackets and common ASCII
# punctuation.
CHAT_STRIP = r"[\s()\[\]{}<>,.!?;:'\"]"


def phones(accounts: DataFrame) -> DataFrame:
    """(user_id, model, screen) per account; model null when missing or
    empty, screen null when the resolution does not parse."""
    m = phone_model("phone_model")
    return accounts.select("user_id", F.when(m != "", m).alias("model"), screen_size("resolution").alias("screen"))


def _profile_features(accounts: DataFrame, activity_wide: DataFrame) -> DataFrame:
    """gender, birth_year and the four activity counts as strings (counts only
    when positive); empty values are null."""
    g = norm_text("gender")
    year = F.substring("birthday", 1, 4)
    base = accounts.select("user_id", F.when(g != "", g).alias("gender"),
                           F.when(year != "", year).alias("birth_year"))
    w = activity_wide.select("user_id", *[F.when(F.col(f) > 0, F.col(f).cast("string")).alias(f) for f in FEATURES])
    return base.join(w, "user_id", "left")


def _stack(cols: list[str]) -> F.Column:
    parts = ", ".join(f"'{c}', {c}" for c in cols)
    return F.expr(f"stack({len(cols)}, {parts})").alias("feature", "value")


def chat_crosstabs(chats: DataFrame, accounts: DataFrame, activity_wide: DataFrame) -> DataFrame:
    """Distinct chat partners per sender crossed with profile, activity and
    phone features; senders lacking a value are left out of that feature."""
    partners = (chats.select(F.col("from").alias("user_id"), F.col("to")).distinct()
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("partners")))
    feats = (_profile_features(accounts, activity_wide)
             .join(phones(accounts).select("user_id", F.col("screen").cast("string").alias("screen"), "model"),
                   "user_id"))
    cols = ["gender", "birth_year", *FEATURES, "screen", "model"]
    long = partners.join(feats, "user_id").select("partners", _stack(cols)).where(F.col("value").isNotNull())
    return long.groupBy("feature", "partners", "value").agg(F.count(F.lit(1)).alias("users"))


def device_chat_rate(accounts: DataFrame, chats: DataFrame, min_screen_users: int = 100,
                     min_model_users: int = 100) -> DataFrame:
    """Share of users who ever sent a message, by screen size (groups of at
    least ``min_screen_users``) and model (more than ``min_model_users``)."""
    senders = chats.select(F.col("from").alias("user_id")).distinct().withColumn("sent", F.lit(1))
    p = phones(accounts).join(senders, "user_id", "left")
    long = p.select("sent", F.expr("stack(2, 'screen', cast(screen as string), 'model', model)")
                    .alias("by", "key")).where(F.col("key").isNotNull())
    agg = long.groupBy("by", "key").agg(F.count(F.lit(1)).alias("users"), F.count("sent").alias("senders"))
    keep = (((F.col("by") == "screen") & (F.col("users") >= min_screen_users))
            | ((F.col("by") == "model") & (F.col("users") > min_model_users)))
    return (agg.where(keep & (F.col("senders") > 0))
            .select("by", "key", (F.col("senders") / F.col("users")).alias("rate"), "users"))


def screen_models(accounts: DataFrame) -> DataFrame:
    """Sorted distinct models per screen size."""
    p = phones(accounts).where(F.col("screen").isNotNull())
    return p.groupBy("screen").agg(F.sort_array(F.collect_set("model")).alias("models"))


def model_crosstabs(accounts: DataFrame, activity_wide: DataFrame) -> DataFrame:
    """Phone model crossed with gender, birth year and activity counts."""
    feats = _profile_features(accounts, activity_wide).join(
        phones(accounts).where(F.col("model").isNotNull()).select("user_id", "model"), "user_id")
    cols = ["gender", "birth_year", *FEATURES]
    long = feats.select("model", _stack(cols)).where(F.col("value").isNotNull())
    return long.groupBy("feature", "model", "value").agg(F.count(F.lit(1)).alias("users"))


def model_activity_means(accounts: DataFrame, activity_wide: DataFrame,
                         models=LISTED_MODELS) -> DataFrame:
    """Mean activity counts of users with a positive count, for the listed
    models and for all users with a model."""
    p = phones(accounts).where(F.col("model").isNotNull()).select("user_id", "model")
    w = p.join(activity_wide, "user_id", "left")
    tagged = (w.where(F.col("model").isin(list(models)))
              .unionByName(w.withColumn("model", F.lit("All"))))
    long = tagged.select("model", F.expr(
        "stack(4, 'following', following, 'followers', followers, 'likes', likes, 'posts', posts)")
        .alias("feature", "n"))
    return (long.where(F.col("n") > 0).groupBy("model", "feature").agg(F.avg("n").alias("mean")))


def gender_chat_words(chats: DataFrame, accounts: DataFrame, max_messages: int = 100) -> DataFrame:
    """Women and men who use each word in chat, and how far it leans to women.

    Senders with more than ``max_messages`` messages are left out. A sender counts once for a word.
    """
    light = (chats.groupBy(F.col("from").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") <= max_messages).select("user_id"))
    people = accounts.select("user_id", strict_gender("gender").alias("gender")).where(F.col("gender").isNotNull())
    first = F.try_element_at(F.col("payload.bodies"), F.lit(1))["msg"]
    used = (chats.select(F.col("from").alias("user_id"), F.explode(F.split(F.lower(first), r"(?U)\s+")).alias("piece"))
            .select("user_id", F.regexp_replace("piece", CHAT_STRIP, "").alias("word")).where(F.col("word") != "").distinct()
            .join(light, "user_id", "left_semi").join(people, "user_id"))
    women, men = (F.when(F.col("gender") == g, F.col("user_id")) for g in "fm")
    senders = used.select("user_id", "gender").distinct().agg(F.count(women).alias("_w"), F.count(men).alias("_m"))
    words = used.groupBy("word").agg(F.count(women).alias("women"), F.count(men).alias("men"))
    # One row of totals.
    lean = ((F.col("women") + 1) / (F.col("_w") + 2)) / ((F.col("men") + 1) / (F.col("_m") + 2))
    return words.crossJoin(F.broadcast(senders)).select("word", "women", "men", lean.alias("lean"))


def chat_corpus(chats: DataFrame, max_messages: int = 100) -> DataFrame:
    """Cleaned first-body texts of senders with at most ``max_messages``
    messages, in sending order."""
    counts = chats.groupBy(F.col("from").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    first = F.try_element_at(F.col("payload.bodies"), F.lit(1))["msg"]
    texts = (chats.select(F.col("from").alias("user_id"), "sent_at", "msg_id",
                          F.regexp_replace(first, CHAT_STRIP, "").alias("text"))
             .where(F.col("text").isNotNull()))
    light = counts.where(F.col("n") <= max_messages).select("user_id")
    return (texts.join(light, "user_id")
            .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("sent_at", "msg_id", "text"))).alias("_m"))
            .select("user_id", F.transform("_m", lambda m: m["text"]).alias("messages")))
