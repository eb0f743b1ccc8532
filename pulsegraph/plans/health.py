"""Jobs over wearable uploads: weekly health reports, advice and cohorts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.state import RunFolder, SnapshotStore, checkpoint_root, input_state
from pulsegraph.operators import health as H
from pulsegraph.sources import wearables as W
from pulsegraph.sources.sinks import publish_latest
from pulsegraph.sources.tables import Tables

WEEK = ("2025-06-23", "2025-06-30")
AS_OF = "2025-07-01"
LOOK_BACK_DAYS = 400


def _records(spark: SparkSession, root: str) -> DataFrame:
    return W.read_records(spark, Tables(spark, root).path("wearable_records"))


def _week(spark: SparkSession, root: str) -> DataFrame:
    return W.in_period(_records(spark, root), *WEEK)


def _look_back(spark: SparkSession, root: str) -> DataFrame:
    start = (dt.date.fromisoformat(AS_OF) - dt.timedelta(days=LOOK_BACK_DAYS)).isoformat()
    return W.in_period(_records(spark, root), start, AS_OF)


def normalize_step_activity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One typed activity row per usable step upload.

    Writes them under ``out`` (default: a new folder in the shared state folder)
    as ``activity``, partitioned by local date, and the uploads that cannot be
    used with the reason as a new folder in ``quarantine``."""
    out = out or f"{checkpoint_root(spark)}/step_activity/{uuid.uuid4().hex}"
    records = _records(spark, root)
    W.step_quarantine(records).write.parquet(f"{out}/quarantine/run={uuid.uuid4().hex}")
    activity = W.normalize_step_activity(records)
    W.write_step_activity(activity, f"{out}/activity")
    return activity


def step_records(spark: SparkSession, root: str) -> DataFrame:
    """Positive step records of the week."""
    return H.step_records(W.step_activity(_week(spark, root)))


def weekly_step_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total steps of the week per walking user."""
    totals = H.step_totals(W.step_activity(_week(spark, root)))
    return totals.select("uid", F.col("total").alias("total_step"))


def weekly_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance of the week per walking user, with the longest record."""
    return H.total_distance(W.step_activity(_week(spark, root)))


def step_trend(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered step records of the week per walking user."""
    return H.step_trend(W.step_activity(_week(spark, root)))


def step_rank_in_followees(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each real user's weekly steps among walking followees."""
    totals = H.step_totals(W.step_activity(_week(spark, root)))
    return H.step_rank_in_followees(totals, Tables(spark, root).follow_edges)


def step_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Weekly step percentile among all walking users."""
    return H.step_percentile(H.step_totals(W.step_activity(_week(spark, root))))


def approx_step_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of weekly step totals."""
    return H.approx_step_quantiles(H.step_totals(W.step_activity(_week(spark, root))))


def calories_burned(spark: SparkSession, root: str) -> DataFrame:
    """Weekly calories from runs and steps."""
    week = _week(spark, root)
    return H.calories_burned(W.step_activity(week), week)


def activity_time(spark: SparkSession, root: str) -> DataFrame:
    """Weekly activity duration."""
    return H.activity_time(_week(spark, root))


def heart_rate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly heart-rate minimum, maximum and mean."""
    return H.heart_rate_summary(_week(spark, root))


def calorie_balance(spark: SparkSession, root: str) -> DataFrame:
    """Calorie intake minus burn on 2025-06-29."""
    return H.calorie_balance(W.in_period(_records(spark, root), "2025-06-29", "2025-06-30"))


def hourly_step_plan(spark: SparkSession, root: str) -> DataFrame:
    """Typical hourly share of daily steps."""
    return H.hourly_step_plan(_records(spark, root))


def max_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Recommended maximum heart rate per account."""
    return H.max_heart_rate(Tables(spark, root).accounts, _records(spark, root), AS_OF)


def sport_need_mask(spark: SparkSession, root: str) -> DataFrame:
    """Bit mask selecting each user's sport plan."""
    return H.sport_need_mask(Tables(spark, root).accounts, _records(spark, root))


def cohort_sleep(spark: SparkSession, root: str) -> DataFrame:
    """Mean sleep per gender and age."""
    return H.cohort_sleep(Tables(spark, root).accounts, _week(spark, root), AS_OF)


def cohort_steps(spark: SparkSession, root: str) -> DataFrame:
    """Mean steps per gender and age."""
    return H.cohort_steps(Tables(spark, root).accounts, W.step_activity(_week(spark, root)), AS_OF)


def cohort_body_fat(spark: SparkSession, root: str) -> DataFrame:
    """Mean body-fat rate per gender and age."""
    return H.cohort_body_fat(Tables(spark, root).accounts, _records(spark, root), AS_OF)


def steps_bmi_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Users by step bucket and BMI bucket."""
    return H.steps_bmi_histogram(_records(spark, root), Tables(spark, root).accounts)


def body_composition(spark: SparkSession, root: str) -> DataFrame:
    """Per-user body-scale means with step bucket."""
    return H.body_composition(_records(spark, root))


def body_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation between body-scale metrics across users."""
    return H.body_correlation(H.body_composition(_records(spark, root)))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run distance, count and days over 400 days."""
    return H.run_summary(_look_back(spark, root))


def video_time(spark: SparkSession, root: str) -> DataFrame:
    """Workout video time over 400 days."""
    return H.video_time(_look_back(spark, root))


def heart_rate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate readings over 400 days."""
    return H.heart_rate_readings(_look_back(spark, root))


def record_type_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per upload kind."""
    return H.record_type_users(_records(spark, root))


def sport_plans(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    """Sports for every user by their needs, published as one plan per user that replaces an earlier one
    (default: in the shared state folder of these tables)."""
    masks = H.sport_need_mask(Tables(spark, root).accounts, _records(spark, root), measured=True)
    plans = RunFolder(spark, "sport_plans").write("rows", H.sport_plans(masks))
    publish_latest(plans, "user_id", ["sport"], publish_to or input_state(spark, "published_sport_plans", root), ascending=True)
    return plans


def weekly_health_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weekly JSON health report per user for the week ending 2025-06-30. It replaces the report of its
    week only, in ``out`` or by default in the shared state folder of these tables."""
    report = H.weekly_health_report(_week(spark, root), Tables(spark, root).follow_edges, WEEK[1])
    if not out:
        return SnapshotStore(spark, input_state(spark, "weekly_health_report", root)).write(WEEK[1], report)
    H.write_weekly_report(report, out, WEEK[1])
    return report


# Reference SQL (DuckDB) over views named like the tables.
_WEEK = "record_time >= 1750608000000 AND record_time < 1751212800000"
_STEP_ROWS = f"""steps AS (
  SELECT uid, record_id, record_time,
         CASE WHEN lower(trim(device)) = 'mi_band' THEN info.step ELSE info.sum.step END AS steps,
         CASE WHEN lower(trim(device)) = 'mi_band'
              THEN coalesce(info.walkDistance, 0) + coalesce(info.runDistance, 0)
              ELSE coalesce(info.sum.distance, 0) END AS distance_m
  FROM wearable_records
  WHERE goal_type = 3 AND info IS NOT NULL AND lower(trim(device)) NOT IN ('health', 'pedometer')
    AND {_WEEK}),
sr AS (SELECT * FROM steps WHERE steps > 0),
tot AS (SELECT uid, sum(steps) AS total FROM sr GROUP BY 1)"""

STEP_RECORDS_SQL = f"""
WITH {_STEP_ROWS}
SELECT uid, record_id, make_timestamp(record_time * 1000) AS record_ts, steps FROM sr
"""

WEEKLY_STEP_TOTALS_SQL = f"""
WITH {_STEP_ROWS}
SELECT uid, total AS total_step FROM tot
"""

WEEKLY_DISTANCE_SQL = f"""
WITH {_STEP_ROWS},
longest AS (SELECT uid, distance_m / 1000 AS max_km, make_timestamp(record_time * 1000) AS max_ts,
                   row_number() OVER (PARTITION BY uid ORDER BY distance_m DESC, record_time DESC,
                                      record_id DESC) AS rn
            FROM sr)
SELECT t.uid, t.km, l.max_km, l.max_ts
FROM (SELECT uid, round(sum(distance_m) / 1000, 2) AS km FROM sr GROUP BY uid) t
JOIN longest l ON l.uid = t.uid AND l.rn = 1
"""

STEP_TREND_SQL = f"""
WITH {_STEP_ROWS}
SELECT uid, list(struct_pack(steps := steps, ts := make_timestamp(record_time * 1000))
                 ORDER BY record_time, record_id) AS trend
FROM sr GROUP BY uid
"""

STEP_PERCENTILE_SQL = f"""
WITH {_STEP_ROWS}
SELECT uid AS user_id,
       round(100.0 * (SELECT count(*) FROM tot t2 WHERE t2.total < t.total) / (SELECT count(*) FROM tot), 1) AS pct
FROM tot t
"""

STEP_RANK_IN_FOLLOWEES_SQL = f"""
WITH {_STEP_ROWS},
fl AS (SELECT DISTINCT follower_id AS uid, leader_id AS fid FROM follow_edges),
j AS (SELECT t.uid, t.total, f.total AS ft FROM tot t JOIN fl USING (uid) JOIN tot f ON f.uid = fl.fid
      WHERE t.uid >= 1075)
SELECT uid AS user_id, least(count(*) FILTER (WHERE ft < total) + 1, count(*)) AS rank, count(*) AS n
FROM j GROUP BY uid
"""

CALORIES_BURNED_SQL = f"""
WITH {_STEP_ROWS},
runs AS (SELECT uid, sum(coalesce(info.calorie, 0)) AS run FROM wearable_records
         WHERE goal_type = 6 AND {_WEEK} GROUP BY 1)
SELECT coalesce(t.uid, r.uid) AS uid, coalesce(r.run, 0) + 7.332 * floor(coalesce(t.total, 0) / 120) AS kcal
FROM tot t FULL JOIN runs r ON r.uid = t.uid
"""

ACTIVITY_TIME_SQL = f"""
SELECT uid, sum(sum.duration) AS duration FROM wearable_records
WHERE goal_type = 13 AND sum.duration > 0 AND {_WEEK} GROUP BY 1
"""

HEART_RATE_SUMMARY_SQL = f"""
WITH per AS (SELECT uid, min(info.bpm) AS min_bpm, max(info.bpm) AS max_bpm, avg(info.bpm) AS mean_bpm
             FROM wearable_records WHERE info.bpm > 0 AND {_WEEK} GROUP BY 1)
SELECT *, (SELECT avg(mean_bpm) FROM per) AS cohort_mean FROM per
"""

RUN_SUMMARY_SQL = """
SELECT uid, sum(info.distance) AS distance, count(*) AS runs,
       count(DISTINCT CAST(make_timestamp(record_time * 1000) + INTERVAL 8 HOUR AS DATE)) AS days
FROM wearable_records WHERE goal_type = 6 AND info.distance > 0
  AND record_time >= 1716739200000 AND record_time < 1751299200000 GROUP BY 1
"""

VIDEO_TIME_SQL = """
SELECT uid, sum(info.total_duration) AS duration FROM wearable_records
WHERE goal_type = 2 AND info.total_duration > 0
  AND record_time >= 1716739200000 AND record_time < 1751299200000 GROUP BY 1
"""

HEART_RATE_READINGS_SQL = """
SELECT uid, record_id, info.bpm AS bpm FROM wearable_records
WHERE goal_type = 7 AND info.bpm > 0 AND record_time >= 1716739200000 AND record_time < 1751299200000
"""

RECORD_TYPE_USERS_SQL = """
SELECT goal_type, count(DISTINCT uid) AS users FROM wearable_records GROUP BY 1
"""

HOURLY_STEP_PLAN_SQL = """
WITH h AS (SELECT uid, CAST(pos - 1 AS INT) AS hour, avg(r.step) AS mean FROM
             (SELECT uid, unnest(info.records) AS r, generate_subscripts(info.records, 1) AS pos
              FROM wearable_records WHERE goal_type = 3 AND lower(trim(device)) = 'health')
           WHERE r.step IS NOT NULL GROUP BY 1, 2),
k AS (SELECT * FROM (SELECT *, mean / sum(mean) OVER (PARTITION BY uid) AS raw FROM h) WHERE raw > 0.05)
SELECT uid, hour, mean / sum(mean) OVER (PARTITION BY uid) AS share FROM k
"""

COHORT_STEPS_SQL = f"""
WITH {_STEP_ROWS},
per AS (SELECT uid, avg(steps) AS m FROM sr GROUP BY uid),
who AS (SELECT user_id AS uid, lower(trim(gender)) AS gender,
               CASE WHEN regexp_full_match(birthday, '([0-9]+)-([0-9]{{2}})-([0-9]{{2}})')
                    THEN 2025 - CAST(substr(birthday, 1, strpos(birthday, '-') - 1) AS INT)
                         + CASE WHEN '07-01' > right(birthday, 5) THEN 1 ELSE 0 END
                    ELSE -1 END AS a
        FROM accounts)
SELECT gender, CAST(CASE WHEN a BETWEEN 10 AND 130 THEN a ELSE -1 END AS INT) AS age, avg(m) AS steps
FROM per JOIN who USING (uid) GROUP BY 1, 2
"""

STEPS_BMI_HISTOGRAM_SQL = """
WITH rows AS (
  SELECT uid,
         CASE WHEN lower(trim(device)) = 'mi_band' THEN info.step ELSE info.sum.step END AS steps
  FROM wearable_records
  WHERE goal_type = 3 AND info IS NOT NULL AND lower(trim(device)) NOT IN ('health', 'pedometer')),
per AS (SELECT uid, CAST(floor(avg(steps) / 1000) AS BIGINT) AS ksteps FROM rows WHERE steps >= 100 GROUP BY uid),
body AS (SELECT user_id AS uid, CAST(floor(weight_kg / ((height_cm / 100) * (height_cm / 100))) AS BIGINT) AS bmi
         FROM accounts WHERE height_cm IS NOT NULL AND height_cm <> 0 AND weight_kg IS NOT NULL AND weight_kg <> 0)
SELECT ksteps, bmi, count(*) AS users FROM per JOIN body USING (uid) GROUP BY 1, 2
"""

_WHO = """who AS (SELECT user_id AS uid, lower(trim(gender)) AS gender,
               CASE WHEN regexp_full_match(birthday, '([0-9]{4})-([0-9]{2})-([0-9]{2})')
                    THEN 2025 - CAST(substr(birthday, 1, strpos(birthday, '-') - 1) AS INT)
                         + CASE WHEN '07-01' > right(birthday, 5) THEN 1 ELSE 0 END
                    END AS a
        FROM accounts)"""

COHORT_SLEEP_SQL = f"""
WITH per AS (SELECT uid, avg(info.shallowSleepTime) AS s, avg(info.deepSleepTime) AS d
             FROM wearable_records
             WHERE {_WEEK} AND lower(trim(device)) = 'mi_band'
               AND info.shallowSleepTime > 0 AND info.deepSleepTime > 0
             GROUP BY uid),
{_WHO}
SELECT gender, CAST(CASE WHEN a BETWEEN 10 AND 130 THEN a ELSE -1 END AS INT) AS age,
       avg(s) AS shallow, avg(d) AS deep
FROM per JOIN who USING (uid) GROUP BY 1, 2
"""

COHORT_BODY_FAT_SQL = f"""
WITH per AS (SELECT uid, avg(info.body_fat_race) AS f FROM wearable_records
             WHERE lower(trim(device)) = 'picooc' AND info.body_fat_race > 0 GROUP BY uid),
{_WHO}
SELECT gender, CAST(CASE WHEN a BETWEEN 10 AND 130 THEN a ELSE -1 END AS INT) AS age, avg(f) AS fat
FROM per JOIN who USING (uid) GROUP BY 1, 2
"""

CALORIE_BALANCE_SQL = """
WITH day AS (SELECT uid, goal_type, lower(trim(device)) AS dev, info FROM wearable_records
             WHERE record_time >= 1751126400000 AND record_time < 1751212800000),
parts AS (
  SELECT uid,
         coalesce(sum(CASE WHEN goal_type = 8 THEN info.calories END), 0) AS intake,
         coalesce(sum(CASE WHEN dev = 'mi_band' AND info.runCalorie > 0 THEN info.runCalorie END), 0) AS band,
         coalesce(sum(CASE WHEN dev = 'pedometer'
                           THEN coalesce(list_sum(list_transform(info.steps, lambda x: coalesce(x, 0))), 0) END), 0)
           AS ped,
         coalesce(sum(CASE WHEN dev = 'run_tracker' THEN info.calorie END), 0) AS run
  FROM day WHERE goal_type = 8 OR dev IN ('mi_band', 'pedometer', 'run_tracker')
  GROUP BY uid)
SELECT uid, intake - (band + 7.332 * floor(ped / 120)) - run AS kcal FROM parts
"""

MAX_HEART_RATE_SQL = """
WITH sleep AS (
  SELECT uid, info.shallowSleepTime AS s, info.deepSleepTime AS d,
         row_number() OVER (PARTITION BY uid ORDER BY info.created DESC, record_id DESC) AS rn
  FROM wearable_records
  WHERE lower(trim(device)) = 'mi_band' AND info.created IS NOT NULL
    AND info.shallowSleepTime IS NOT NULL AND info.deepSleepTime IS NOT NULL),
latest AS (SELECT uid, (s + d > 360 AND d > 180) AS good FROM sleep WHERE rn = 1),
acc AS (SELECT user_id,
               CASE WHEN regexp_full_match(birthday, '([0-9]{4})-([0-9]{2})-([0-9]{2})')
                    THEN 2025 - CAST(substr(birthday, 1, strpos(birthday, '-') - 1) AS INT)
                         + CASE WHEN '07-01' > right(birthday, 5) THEN 1 ELSE 0 END
                    ELSE 22 END AS age
        FROM accounts)
SELECT a.user_id, CAST(220 - a.age - CASE WHEN l.good = false THEN 20 ELSE 0 END AS INT) AS bpm
FROM acc a LEFT JOIN latest l ON l.uid = a.user_id
"""

SPORT_PLANS_SQL = """
WITH fat AS (SELECT uid, arg_max(info.body_fat_race > 30, (info.created, record_id)) AS high FROM wearable_records
             WHERE lower(trim(device)) = 'picooc' AND info.created IS NOT NULL AND info.body_fat_race IS NOT NULL GROUP BY uid),
sleep AS (SELECT uid, arg_max(info.shallowSleepTime + info.deepSleepTime <= 360 OR info.deepSleepTime <= 180, (info.created, record_id)) AS poor
          FROM wearable_records WHERE lower(trim(device)) = 'mi_band' AND info.created IS NOT NULL
            AND info.shallowSleepTime IS NOT NULL AND info.deepSleepTime IS NOT NULL GROUP BY uid),
ids AS (SELECT user_id FROM accounts UNION SELECT uid FROM fat UNION SELECT uid FROM sleep),
m AS (SELECT i.user_id, CAST((CASE WHEN lower(trim(a.gender)) = 'f' THEN 1 ELSE 0 END) + (CASE WHEN f.high THEN 2 ELSE 0 END)
                             + (CASE WHEN s.poor THEN 4 ELSE 0 END) AS INT) AS mask
      FROM ids i LEFT JOIN accounts a USING (user_id) LEFT JOIN fat f ON f.uid = i.user_id LEFT JOIN sleep s ON s.uid = i.user_id),
rules(mask, sports) AS (VALUES
  (0, '打羽毛球 踢足球 打篮球 打网球 攀岩 爬山 跑步 跳舞 滑冰 滑雪 骑行 健身'), (1, '打羽毛球 跑步 练瑜伽 打网球 攀岩 爬山 滑冰 跳舞 骑行 健身'),
  (2, '打羽毛球 慢走 骑行 慢跑'), (3, '打羽毛球 慢走 瑜伽 慢跑 骑行'), (4, '滑冰 健身'), (5, '滑冰 练习健美操 练瑜伽 跳舞 滑雪 健身'),
  (6, '健身'), (7, '瑜伽 健身'))
SELECT DISTINCT user_id, unnest(string_split(sports || ' 打乒乓球 打高尔夫 踢毽子 打台球 练习太极 慢走 做广播体操', ' ')) AS sport, mask
FROM m JOIN rules USING (mask)
"""

SPORT_NEED_MASK_SQL = """
WITH fat AS (
  SELECT uid, info.body_fat_race > 30 AS high,
         row_number() OVER (PARTITION BY uid ORDER BY info.created DESC, record_id DESC) AS rn
  FROM wearable_records WHERE lower(trim(device)) = 'picooc' AND info.created IS NOT NULL),
sleep AS (
  SELECT uid, (info.shallowSleepTime + info.deepSleepTime <= 360 OR info.deepSleepTime <= 180) AS poor,
         row_number() OVER (PARTITION BY uid ORDER BY info.created DESC, record_id DESC) AS rn
  FROM wearable_records
  WHERE lower(trim(device)) = 'mi_band' AND info.created IS NOT NULL
    AND info.shallowSleepTime IS NOT NULL AND info.deepSleepTime IS NOT NULL),
ids AS (SELECT user_id FROM accounts UNION SELECT uid FROM fat WHERE rn = 1
        UNION SELECT uid FROM sleep WHERE rn = 1)
SELECT i.user_id,
       CAST(CASE WHEN lower(trim(a.gender)) = 'f' THEN 1 ELSE 0 END
            + CASE WHEN f.high THEN 2 ELSE 0 END + CASE WHEN s.poor THEN 4 ELSE 0 END AS INT) AS mask
FROM ids i LEFT JOIN accounts a ON a.user_id = i.user_id
LEFT JOIN fat f ON f.uid = i.user_id AND f.rn = 1
LEFT JOIN sleep s ON s.uid = i.user_id AND s.rn = 1
"""

BODY_COMPOSITION_SQL = """
WITH rows AS (
  SELECT uid, CASE WHEN lower(trim(device)) = 'mi_band' THEN info.step ELSE info.sum.step END AS steps
  FROM wearable_records
  WHERE goal_type = 3 AND info IS NOT NULL AND lower(trim(device)) NOT IN ('health', 'pedometer')),
buckets AS (SELECT uid, CAST(floor(avg(steps) / 1000) AS BIGINT) AS ksteps FROM rows WHERE steps >= 100 GROUP BY uid),
scale AS (SELECT uid, info FROM wearable_records WHERE lower(trim(device)) = 'picooc'),
long AS (
  SELECT uid, 'viseral_fat_level' AS metric, info.viseral_fat_level AS v FROM scale
  UNION ALL SELECT uid, 'muscle_rate', info.muscle_rate FROM scale
  UNION ALL SELECT uid, 'bmr', info.bmr FROM scale
  UNION ALL SELECT uid, 'weight', info.weight FROM scale
  UNION ALL SELECT uid, 'water_rate', info.water_rate FROM scale
  UNION ALL SELECT uid, 'bmi', info.bmi FROM scale
  UNION ALL SELECT uid, 'protein_race', info.protein_race FROM scale
  UNION ALL SELECT uid, 'body_score', info.body_score FROM scale
  UNION ALL SELECT uid, 'body_fat_race', info.body_fat_race FROM scale
  UNION ALL SELECT uid, 'bone_mass', info.bone_mass FROM scale),
means AS (SELECT uid, metric, avg(v) AS mean FROM long WHERE v IS NOT NULL GROUP BY uid, metric)
SELECT m.uid, b.ksteps, m.metric, m.mean FROM means m JOIN buckets b USING (uid) WHERE m.mean > 0
"""

NORMALIZE_STEP_ACTIVITY_SQL = """
WITH rows AS (
  SELECT record_id, uid, lower(trim(device)) AS device, make_timestamp(record_time * 1000) AS record_ts,
         CASE WHEN lower(trim(device)) = 'mi_band' THEN info.step ELSE info.sum.step END AS steps,
         CASE WHEN lower(trim(device)) = 'mi_band'
              THEN coalesce(info.walkDistance, 0) + coalesce(info.runDistance, 0)
              ELSE coalesce(info.sum.distance, 0) END AS distance_m
  FROM wearable_records
  WHERE goal_type = 3 AND info IS NOT NULL AND lower(trim(device)) NOT IN ('health', 'pedometer'))
SELECT record_id, uid, device, record_ts, steps, distance_m FROM rows WHERE steps > 0
"""

BODY_CORRELATION_SQL = f"""
WITH comp AS ({BODY_COMPOSITION_SQL}),
names AS (SELECT DISTINCT unnest(['viseral_fat_level', 'muscle_rate', 'bmr', 'weight', 'water_rate', 'bmi',
                                  'protein_race', 'body_score', 'body_fat_race', 'bone_mass']) AS m),
stats AS (SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS n,
                 covar_samp(a.mean, b.mean) AS cov, stddev_samp(a.mean) AS sx, stddev_samp(b.mean) AS sy
          FROM comp a JOIN comp b ON a.uid = b.uid GROUP BY 1, 2)
SELECT x.m AS metric_a, y.m AS metric_b,
       CASE WHEN s.n >= 2 AND s.sx > 0 AND s.sy > 0 THEN s.cov / (s.sx * s.sy) END AS r
FROM names x CROSS JOIN names y
LEFT JOIN stats s ON s.metric_a = x.m AND s.metric_b = y.m
"""
