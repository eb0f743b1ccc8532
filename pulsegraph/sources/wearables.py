"""Wearable-device uploads: declared schema, validation and step rows.

Uploads are documents whose ``info`` shape depends on the record kind
(``goal_type``) and the device. The schema below declares every field the
jobs read; all are nullable. Device names are compared trimmed and
lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegraph.functions.common import (in_local_period_ms, local_date_ms,
                                         ms_to_ts, norm_device)

# Record kinds.
VIDEO, STEPS, SCORE_A, SCORE_B, RUN, HEART_RATE, FOOD, BODY_SCALE, ACTIVITY = 2, 3, 4, 5, 6, 7, 8, 9, 13

BODY_METRICS = ("viseral_fat_level", "muscle_rate", "bmr", "weight", "water_rate", "bmi",
                "protein_race", "body_score", "body_fat_race", "bone_mass")

INFO_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()),
    T.StructField("walkDistance", T.DoubleType()),
    T.StructField("runDistance", T.DoubleType()),
    T.StructField("sum", T.StructType([T.StructField("step", T.LongType()),
                                       T.StructField("distance", T.DoubleType())])),
    T.StructField("records", T.ArrayType(T.StructType([T.StructField("step", T.LongType())]))),
    T.StructField("steps", T.ArrayType(T.DoubleType())),
    T.StructField("runCalorie", T.DoubleType()),
    T.StructField("shallowSleepTime", T.LongType()),
    T.StructField("deepSleepTime", T.LongType()),
    T.StructField("created", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("calorie", T.DoubleType()),
    T.StructField("total_duration", T.LongType()),
    T.StructField("bpm", T.LongType()),
    T.StructField("calories", T.DoubleType()),
    *[T.StructField(m, T.DoubleType()) for m in BODY_METRICS],
])

RECORD_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("goal_type", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("record_time", T.LongType()),
    T.StructField("info", INFO_SCHEMA),
    T.StructField("sum", T.StructType([T.StructField("duration", T.LongType())])),
])


def read_records(spark, path: str) -> DataFrame:
    """Read uploads with the declared schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def in_period(records: DataFrame, start: str, end: str) -> DataFrame:
    """Records with ``record_time`` in ``[start, end)`` local days."""
    return records.where(in_local_period_ms("record_time", start, end))


def with_device(records: DataFrame) -> DataFrame:
    return records.withColumn("device", norm_device("device"))


def step_fields(device: F.Column):
    """Steps and distance (m) of a step upload, read by device."""
    info = F.col("info")
    is_band = device == "mi_band"
    steps = F.when(is_band, info["step"]).otherwise(info["sum"]["step"])
    distance = F.when(
        is_band, F.coalesce(info["walkDistance"], F.lit(0.0)) + F.coalesce(info["runDistance"], F.lit(0.0))
    ).otherwise(F.coalesce(info["sum"]["distance"], F.lit(0.0)))
    return steps, distance


def classify_step_records(records: DataFrame) -> DataFrame:
    """Every step upload with its parsed steps and distance and a ``reason``
    that is null for a usable row."""
    device = norm_device("device")
    steps, distance = step_fields(device)
    reason = (F.when(F.col("info").isNull(), F.lit("info missing"))
              .when(device.isin("health", "pedometer"), F.lit("no daily total"))
              .when(steps.isNull(), F.lit("steps missing"))
              .when(steps <= 0, F.lit("steps not positive")))
    return (records.where(F.col("goal_type") == STEPS)
            .select("record_id", "uid", device.alias("device"),
                    ms_to_ts("record_time").alias("record_ts"), "record_time",
                    steps.alias("steps"), distance.alias("distance_m"), reason.alias("reason")))


def step_activity(records: DataFrame) -> DataFrame:
    """One typed activity row per usable step upload.

    ``mi_band``: steps ``info.step``, distance walk + run distance (a missing
    part counts 0). Other devices: ``info.sum.step`` and ``info.sum.distance``.
    Hourly-array devices carry no total and give no row.
    """
    return (classify_step_records(records).where(F.col("reason").isNull())
            .select("record_id", "uid", "device", "record_ts", "steps", "distance_m", "record_time"))


def step_quarantine(records: DataFrame) -> DataFrame:
    """Step uploads that cannot be used, with the reason."""
    return (classify_step_records(records).where(F.col("reason").isNotNull())
            .select("record_id", "uid", "device", "record_ts", "reason"))


def normalize_step_activity(records: DataFrame) -> DataFrame:
    return step_activity(records).drop("record_time")


def write_step_activity(activity: DataFrame, path: str) -> None:
    """Write activity rows partitioned by local date; reruns replace only the
    dates they contain."""
    (activity.withColumn("local_date", local_date_ms(F.unix_millis("record_ts")))
     .hint("rebalance", F.col("local_date"))  # few files a date; a very full date is split
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("local_date").parquet(path))
