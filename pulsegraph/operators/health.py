"""Health reports and advice from wearable uploads.

Per-user metrics are conditional aggregates over one scan of the period's
uploads. Ranks among all users use a value histogram (one row per distinct
weekly total, a domain bounded by the step range rather than by the number
of users), so no task ever holds every user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions.common import (REAL_USER_MIN_ID, age_at, cohort_age, is_real,
                                         local_date_ms, norm_device, norm_text)
from pulsegraph.functions.state import checkpoint_root
from pulsegraph.sources.wearables import (ACTIVITY, BODY_METRICS, FOOD, HEART_RATE, RUN, STEPS,
                                          VIDEO, step_activity, step_fields)

# Calories burned per 120 steps: (0.0076 * 4.5 + 0.0786) * 65.
KCAL_PER_120_STEPS = 7.332


def step_totals(activity: DataFrame) -> DataFrame:
    """Sum of steps per uid over step activity rows."""
    return activity.groupBy("uid").agg(F.sum("steps").alias("total"))


def step_records(activity: DataFrame) -> DataFrame:
    return activity.select("uid", "record_id", "record_ts", "steps")


def total_distance(activity: DataFrame) -> DataFrame:
    """Per uid: ``km``, the summed step-record distance in km (two
    decimals), and the single longest record as ``max_km`` at ``max_ts``
    (ties: the later record, then the larger record id)."""
    longest = F.max_by(F.struct((F.col("distance_m") / 1000).alias("km"), F.col("record_ts").alias("ts")),
                       F.struct("distance_m", "record_ts", "record_id"))
    agg = activity.groupBy("uid").agg(F.round(F.sum("distance_m") / 1000, 2).alias("km"), longest.alias("m"))
    return agg.select("uid", "km", F.col("m.km").alias("max_km"), F.col("m.ts").alias("max_ts"))


def step_trend(activity: DataFrame) -> DataFrame:
    """Per uid the step records in time order (ties by record id) as a list
    of (steps, ts); records are not merged by day."""
    ordered = F.array_sort(F.collect_list(F.struct("record_ts", "record_id", "steps")))
    return activity.groupBy("uid").agg(
        F.transform(ordered, lambda r: F.struct(r["steps"].alias("steps"), r["record_ts"].alias("ts")))
        .alias("trend"))


def step_rank_in_followees(totals: DataFrame, follow_edges: DataFrame,
                           min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """``min(1 + followees with fewer steps, n)`` for real users with a total
    and ``n`` followees with a total; 1 is the fewest."""
    follows = follow_edges.select(F.col("follower_id").alias("uid"), F.col("leader_id").alias("fid")).distinct()
    mine = totals.where(is_real("uid", min_id))
    theirs = totals.select(F.col("uid").alias("fid"), F.col("total").alias("ftotal"))
    joined = mine.join(follows, "uid").join(theirs, "fid")
    agg = joined.groupBy("uid").agg(F.count(F.lit(1)).alias("n"),
                                    F.count(F.when(F.col("ftotal") < F.col("total"), 1)).alias("smaller"))
    return agg.select(F.col("uid").alias("user_id"),
                      F.least(F.col("smaller") + 1, F.col("n")).cast("bigint").alias("rank"), "n")


def step_percentile(totals: DataFrame) -> DataFrame:
    """``round(100 * users with a smaller total / users, 1)`` for every user.

    Totals are first reduced to a histogram of distinct values; the running
    count over that histogram is the only ordered pass.
    """
    hist = totals.groupBy("total").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("total")
    cum = hist.select("total",
                      F.coalesce(F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("smaller"),
                      F.sum("c").over(Window.partitionBy()).alias("n"))
    return (totals.join(cum, "total")
            .select(F.col("uid").alias("user_id"), F.round(100.0 * F.col("smaller") / F.col("n"), 1).alias("pct")))


def approx_step_quantiles(totals: DataFrame, qs=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the totals (rank error about n / accuracy)."""
    arr = totals.agg(F.percentile_approx("total", list(qs), accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return arr.select(F.posexplode("v").alias("i", "steps")).select(
        F.element_at(qarr, F.col("i") + 1).alias("q"), F.col("steps").cast("bigint"))


def calories_burned(activity: DataFrame, week: DataFrame) -> DataFrame:
    """Run calories plus ``7.332 * floor(total steps / 120)`` per user."""
    runs = (week.where(F.col("goal_type") == RUN)
            .groupBy("uid").agg(F.sum(F.coalesce(F.col("info.calorie"), F.lit(0.0))).alias("run")))
    steps = step_totals(activity)
    both = steps.join(runs, "uid", "full")
    return both.select("uid", (F.coalesce("run", F.lit(0.0))
                               + KCAL_PER_120_STEPS * F.floor(F.coalesce("total", F.lit(0)) / 120)).alias("kcal"))


def activity_time(week: DataFrame) -> DataFrame:
    """Sum of positive top-level ``sum.duration`` of activity uploads."""
    return (week.where((F.col("goal_type") == ACTIVITY) & (F.col("sum.duration") > 0))
            .groupBy("uid").agg(F.sum("sum.duration").alias("duration")))


def heart_rate_summary(week: DataFrame) -> DataFrame:
    """Min, max and mean bpm per user, with the mean of user means."""
    per = (week.where(F.col("info.bpm") > 0).groupBy("uid")
           .agg(F.min("info.bpm").alias("min_bpm"), F.max("info.bpm").alias("max_bpm"),
                F.avg("info.bpm").alias("mean_bpm")))
    cohort = per.agg(F.avg("mean_bpm").alias("cohort_mean"))
    # the cohort mean is a one-row aggregate, broadcast to every row
    return per.join(F.broadcast(cohort), how="cross")


def calorie_balance(day_records: DataFrame) -> DataFrame:
    """Intake minus step burn minus run calories for one day's uploads."""
    dev = norm_device("device")
    steps_sum = F.aggregate(F.coalesce(F.col("info.steps"), F.array().cast("array<double>")), F.lit(0.0),
                            lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    r = day_records.select(
        "uid",
        F.when(F.col("goal_type") == FOOD, F.col("info.calories")).alias("intake"),
        F.when((dev == "mi_band") & (F.col("info.runCalorie") > 0), F.col("info.runCalorie")).alias("band"),
        F.when(dev == "pedometer", steps_sum).alias("ped"),
        F.when(dev == "run_tracker", F.col("info.calorie")).alias("run"),
        ((F.col("goal_type") == FOOD) | dev.isin("mi_band", "pedometer", "run_tracker")).alias("any"))
    agg = r.where("any").groupBy("uid").agg(
        F.coalesce(F.sum("intake"), F.lit(0.0)).alias("intake"),
        F.coalesce(F.sum("band"), F.lit(0.0)).alias("band"),
        F.coalesce(F.sum("ped"), F.lit(0.0)).alias("ped"),
        F.coalesce(F.sum("run"), F.lit(0.0)).alias("run"))
    burn = F.col("band") + KCAL_PER_120_STEPS * F.floor(F.col("ped") / 120)
    return agg.select("uid", (F.col("intake") - burn - F.col("run")).alias("kcal"))


def hourly_step_plan(records: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Typical share of daily steps per hour from hourly step arrays. A user
    without any step has no plan."""
    h = (records.where((F.col("goal_type") == STEPS) & (norm_device("device") == "health"))
         .select("uid", F.posexplode("info.records").alias("hour", "r"))
         .where(F.col("r.step").isNotNull())
         .groupBy("uid", "hour").agg(F.avg("r.step").alias("mean")))
    w = Window.partitionBy("uid")
    kept = h.withColumn("raw", F.try_divide("mean", F.sum("mean").over(w))).where(F.col("raw") > min_share)
    return kept.select("uid", F.col("hour").cast("int"), (F.col("mean") / F.sum("mean").over(w)).alias("share"))


def _latest(records: DataFrame, device: str, cond, value) -> DataFrame:
    r = records.where((norm_device("device") == device) & F.col("info.created").isNotNull() & cond)
    return r.groupBy("uid").agg(F.max_by(value, F.struct("info.created", "record_id")).alias("v"))


def _poor(good: str):
    return F.col(good).isNotNull() & ~F.col(good)


def latest_sleep(records: DataFrame) -> DataFrame:
    """Whether the latest band upload with both sleep fields shows good sleep
    (shallow + deep > 360 and deep > 180 minutes)."""
    s, d = F.col("info.shallowSleepTime"), F.col("info.deepSleepTime")
    good = ((s + d) > 360) & (d > 180)
    return _latest(records, "mi_band", s.isNotNull() & d.isNotNull(), good).withColumnRenamed("v", "good_sleep")


def max_heart_rate(accounts: DataFrame, records: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """``220 - age``, less 20 after poor sleep."""
    sleep = latest_sleep(records).withColumnRenamed("uid", "user_id")
    age = age_at("birthday", as_of, malformed=22)
    return (accounts.select("user_id", age.alias("age")).join(sleep, "user_id", "left")
            .select("user_id", (220 - F.col("age") - F.when(_poor("good_sleep"), 20).otherwise(0))
                    .cast("int").alias("bpm")))


# Sports for each need mask, and those that suit everyone.
SPORTS = {
    0: ("打羽毛球", "踢足球", "打篮球", "打网球", "攀岩", "爬山", "跑步", "跳舞", "滑冰", "滑雪", "骑行", "健身"),
    1: ("打羽毛球", "跑步", "练瑜伽", "打网球", "攀岩", "爬山", "滑冰", "跳舞", "骑行", "健身"),
    2: ("打羽毛球", "慢走", "骑行", "慢跑"),
    3: ("打羽毛球", "慢走", "瑜伽", "慢跑", "骑行"),
    4: ("滑冰", "健身"),
    5: ("滑冰", "练习健美操", "练瑜伽", "跳舞", "滑雪", "健身"),
    6: ("健身",),
    7: ("瑜伽", "健身"),
}
SPORTS_FOR_ALL = ("打乒乓球", "打高尔夫", "踢毽子", "打台球", "练习太极", "慢走", "做广播体操")


def sport_plans(masks: DataFrame, sports: dict[int, Sequence[str]] = SPORTS, for_all: Sequence[str] = SPORTS_FOR_ALL) -> DataFrame:
    """One row per user and sport: those that ``sports`` lists for the user's mask and those for all, each once."""
    rules = [(mask, sport) for mask in range(8) for sport in dict.fromkeys((*sports.get(mask, ()), *for_all))]
    table = masks.sparkSession.createDataFrame(rules, "mask int, sport string")
    # The rules are a few dozen rows of configuration.
    return masks.join(F.broadcast(table), "mask").select("user_id", "sport", "mask")


def sport_need_mask(accounts: DataFrame, records: DataFrame, measured: bool = False) -> DataFrame:
    """1 female + 2 latest body fat over 30 + 4 poor latest sleep. With ``measured`` the latest
    record that holds a body fat rate counts, otherwise the latest of the scale."""
    rate = F.col("info.body_fat_race")
    fat = _latest(records, "picooc", rate.isNotNull() if measured else F.lit(True), rate > 30) \
        .select(F.col("uid").alias("user_id"), F.col("v").alias("fat"))
    sleep = latest_sleep(records).select(F.col("uid").alias("user_id"), "good_sleep")
    g = accounts.select("user_id", (norm_text("gender") == "f").alias("female"))
    users = g.join(fat, "user_id", "full").join(sleep, "user_id", "full")
    mask = (F.when(F.col("female"), 1).otherwise(0) + F.when(F.col("fat"), 2).otherwise(0)
            + F.when(_poor("good_sleep"), 4).otherwise(0))
    return users.select("user_id", mask.cast("int").alias("mask"))


# --------------------------------------------------------------- cohorts ----

def _cohorts(accounts: DataFrame, as_of: str) -> DataFrame:
    return accounts.select(F.col("user_id").alias("uid"), norm_text("gender").alias("gender"),
                           cohort_age("birthday", as_of).cast("int").alias("age"))


def cohort_sleep(accounts: DataFrame, week: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Mean of per-user mean shallow and deep sleep per gender and age."""
    s, d = F.col("info.shallowSleepTime"), F.col("info.deepSleepTime")
    per = (week.where((norm_device("device") == "mi_band") & (s > 0) & (d > 0))
           .groupBy("uid").agg(F.avg(s).alias("s"), F.avg(d).alias("d")))
    return (per.join(_cohorts(accounts, as_of), "uid").groupBy("gender", "age")
            .agg(F.avg("s").alias("shallow"), F.avg("d").alias("deep")))


def cohort_steps(accounts: DataFrame, activity: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Mean of per-user mean steps per row, per gender and age."""
    per = activity.groupBy("uid").agg(F.avg("steps").alias("m"))
    return (per.join(_cohorts(accounts, as_of), "uid").groupBy("gender", "age")
            .agg(F.avg("m").alias("steps")))


def cohort_body_fat(accounts: DataFrame, records: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Mean of per-user mean body-fat rate per gender and age, all time."""
    fat = F.col("info.body_fat_race")
    per = (records.where((norm_device("device") == "picooc") & (fat > 0))
           .groupBy("uid").agg(F.avg(fat).alias("m")))
    return (per.join(_cohorts(accounts, as_of), "uid").groupBy("gender", "age")
            .agg(F.avg("m").alias("fat")))


# ------------------------------------------------------------- body scale ----

def step_buckets(records: DataFrame, min_steps: int = 100) -> DataFrame:
    """``floor(mean steps / 1000)`` per uid over step rows of at least
    ``min_steps``."""
    act = step_activity(records).where(F.col("steps") >= min_steps)
    return act.groupBy("uid").agg(F.floor(F.avg("steps") / 1000).cast("bigint").alias("ksteps"))


def steps_bmi_histogram(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Users by thousands of mean steps and by BMI bucket."""
    h, w = F.col("height_cm"), F.col("weight_kg")
    bmi = (accounts.where((h > 0) & (w > 0))
           .select(F.col("user_id").alias("uid"), F.floor(w / ((h / 100) * (h / 100))).cast("bigint").alias("bmi")))
    return (step_buckets(records).join(bmi, "uid").groupBy("ksteps", "bmi")
            .agg(F.count(F.lit(1)).alias("users")))


def body_composition(records: DataFrame) -> DataFrame:
    """Positive per-user means of the body-scale metrics, with step bucket."""
    scale = records.where(norm_device("device") == "picooc")
    stack = ", ".join(f"'{m}', info.{m}" for m in BODY_METRICS)
    long = scale.select("uid", F.expr(f"stack({len(BODY_METRICS)}, {stack})").alias("metric", "v"))
    means = (long.where(F.col("v").isNotNull()).groupBy("uid", "metric").agg(F.avg("v").alias("mean"))
             .where(F.col("mean") > 0))
    return means.join(step_buckets(records), "uid").select("uid", "ksteps", "metric", "mean")


def body_correlation(composition: DataFrame) -> DataFrame:
    """Sample Pearson correlation of per-user means for every ordered pair of
    metrics, over users having both; null below two users or with zero
    variance."""
    a = composition.select("uid", F.col("metric").alias("metric_a"), F.col("mean").alias("x"))
    b = composition.select("uid", F.col("metric").alias("metric_b"), F.col("mean").alias("y"))
    stats = (a.join(b, "uid").groupBy("metric_a", "metric_b")
             .agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cov"),
                  F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")))
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.col("cov") / (F.col("sx") * F.col("sy")))
    names = F.array(*[F.lit(m) for m in BODY_METRICS])
    grid = (composition.sparkSession.range(1)
            .select(F.explode(names).alias("metric_a")).select("metric_a", F.explode(names).alias("metric_b")))
    return grid.join(stats.select("metric_a", "metric_b", r.alias("r")), ["metric_a", "metric_b"], "left")


# ------------------------------------------------------------- summaries ----

def run_summary(records: DataFrame) -> DataFrame:
    """Distance, runs and running days per user over run uploads."""
    runs = records.where((F.col("goal_type") == RUN) & (F.col("info.distance") > 0))
    return runs.groupBy("uid").agg(F.sum("info.distance").alias("distance"), F.count(F.lit(1)).alias("runs"),
                                   F.count_distinct(local_date_ms("record_time")).alias("days"))


def video_time(records: DataFrame) -> DataFrame:
    """Total workout video seconds per user."""
    v = records.where((F.col("goal_type") == VIDEO) & (F.col("info.total_duration") > 0))
    return v.groupBy("uid").agg(F.sum("info.total_duration").alias("duration"))


def heart_rate_readings(records: DataFrame) -> DataFrame:
    """Heart-rate readings in ascending order per user."""
    return (records.where((F.col("goal_type") == HEART_RATE) & (F.col("info.bpm") > 0))
            .select("uid", "record_id", F.col("info.bpm").alias("bpm"))
            .orderBy("uid", "bpm", "record_id"))


def record_type_users(records: DataFrame) -> DataFrame:
    """Distinct users per record kind."""
    return records.groupBy("goal_type").agg(F.count_distinct("uid").alias("users"))


# ---------------------------------------------------------- weekly report ----

def weekly_health_report(week: DataFrame, follow_edges: DataFrame, report_date: str,
                         updated=None) -> DataFrame:
    """One JSON document per user merging the week's health metrics.

    Every per-user metric, the step ones included, comes from one grouped
    pass over the week's uploads, which is materialised once in the
    checkpoint folder; rank, percentile and the cohort heart-rate mean are
    derived from that table, so the uploads are scanned once. Absent
    metrics are omitted from the document.
    """
    checkpoint_root(week.sparkSession)
    device = norm_device("device")
    steps, distance = step_fields(device)
    is_step = ((F.col("goal_type") == STEPS) & F.col("info").isNotNull()
               & ~device.isin("health", "pedometer") & (steps > 0))
    ts = F.timestamp_millis("record_time")
    step_row = F.struct(ts.alias("record_ts"), F.col("record_id"), steps.alias("steps"))
    per_user = week.groupBy("uid").agg(
        F.sum(F.when(is_step, steps)).alias("total_step"),
        F.round(F.sum(F.when(is_step, distance)) / 1000, 2).alias("user_distance"),
        F.max_by(F.when(is_step, F.struct((distance / 1000).alias("km"), ts.alias("time"))),
                 F.when(is_step, F.struct(distance, ts, F.col("record_id")))).alias("user_daily_max_distance"),
        F.array_sort(F.collect_list(F.when(is_step, step_row))).alias("_trend"),
        F.sum(F.when(F.col("goal_type") == RUN, F.coalesce(F.col("info.calorie"), F.lit(0.0)))).alias("run_kcal"),
        F.max(F.when(F.col("goal_type") == RUN, F.lit(True))).alias("has_run"),
        F.sum(F.when((F.col("goal_type") == ACTIVITY) & (F.col("sum.duration") > 0), F.col("sum.duration")))
        .alias("activity_time"),
        F.min(F.when(F.col("info.bpm") > 0, F.col("info.bpm"))).alias("hr_min"),
        F.max(F.when(F.col("info.bpm") > 0, F.col("info.bpm"))).alias("hr_max"),
        F.avg(F.when(F.col("info.bpm") > 0, F.col("info.bpm"))).alias("hr_mean")).checkpoint()
    per_user = per_user.withColumn("step_trend", F.when(
        F.col("total_step").isNotNull(),
        F.transform("_trend", lambda r: F.struct(r["steps"].alias("steps"), r["record_ts"].alias("ts"))))).drop("_trend")
    totals = per_user.where(F.col("total_step").isNotNull()).select("uid", F.col("total_step").alias("total"))
    hr_cohort = per_user.agg(F.avg("hr_mean").alias("info_user_heart_ratio_mean"))
    rank = step_rank_in_followees(totals, follow_edges).select(
        F.col("user_id").alias("uid"), F.col("rank").alias("ranking_in_following"))
    pct = step_percentile(totals).select(F.col("user_id").alias("uid"), F.col("pct").alias("user_step_rank_ratio"))
    # hr_cohort is a one-row aggregate, broadcast to every row
    merged = (per_user.join(rank, "uid", "left").join(pct, "uid", "left")
              .join(F.broadcast(hr_cohort), how="cross"))
    has_hr = F.col("hr_mean").isNotNull()
    calories = F.when(F.col("total_step").isNotNull() | F.col("has_run").isNotNull(),
                      F.coalesce("run_kcal", F.lit(0.0))
                      + KCAL_PER_120_STEPS * F.floor(F.coalesce("total_step", F.lit(0)) / 120))
    updated_col = F.lit(updated) if updated is not None else F.to_timestamp(F.lit(report_date))
    doc = F.struct(
        F.col("uid"), F.to_date(F.lit(report_date)).alias("report_date"), updated_col.alias("updated"),
        "total_step", "ranking_in_following", "user_step_rank_ratio", "user_distance",
        "user_daily_max_distance", calories.alias("user_calories"),
        F.when(has_hr, F.struct(F.col("hr_min").alias("min"), F.col("hr_max").alias("max"),
                                F.col("hr_mean").alias("mean"))).alias("user_heart_ratio"),
        F.when(has_hr, F.col("info_user_heart_ratio_mean")).alias("info_user_heart_ratio_mean"),
        "activity_time", "step_trend")
    has_any = (F.col("total_step").isNotNull() | F.col("has_run").isNotNull() | has_hr
               | F.col("activity_time").isNotNull())
    return merged.where(has_any).select("uid", F.to_json(doc).alias("json"))


def write_weekly_report(report: DataFrame, path: str, report_date: str) -> None:
    """Write the documents partitioned by report date; rerunning a week
    replaces only that week's partition."""
    (report.withColumn("report_date", F.lit(report_date))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").json(path))
