"""Alerts for heart rates above the maximum for a user's age, while uploads stream in.

The stream keeps no state: every micro-batch writes its high readings as soon as they
are read, under its batch id, so a batch that is repeated after a restart replaces itself.
Copies of an upload, however late, are told apart by their record id when alerts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegraph.functions.common import age_at, local_date_ms, ms_to_ts
from pulsegraph.sources.wearables import HEART_RATE, RECORD_SCHEMA

# Age assumed where the birthday gives none between 10 and 130.
USUAL_AGE = 22


def heart_rate_limits(accounts: DataFrame, as_of: str) -> DataFrame:
    """Highest normal heart rate of every account: 220 less the age."""
    age = age_at("birthday", as_of)
    return accounts.select("user_id", (220 - F.when(age.between(10, 130), age).otherwise(USUAL_AGE)).alias("most"))


def high_readings(records: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings above their user's limit: record_id, user_id, bpm, record_time."""
    readings = (records.where((F.col("goal_type") == HEART_RATE) & F.col("info.bpm").isNotNull())
                .select("record_id", F.col("uid").alias("user_id"), F.col("info.bpm").alias("bpm"), "record_time"))
    return readings.join(limits, "user_id").where("bpm > most").select(*readings.columns)


def start_heart_rate_alerts(spark: SparkSession, source: str, limits: DataFrame, out: str, checkpoint: str,
                            file_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files in folder ``source`` (only names matching ``file_glob`` when
    given). ``out`` receives the high readings of each micro-batch; a query started again with the same
    ``checkpoint`` goes on where it stopped."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (high_readings(reader.parquet(source), limits).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def daily_alerts(readings: DataFrame) -> DataFrame:
    """High readings by user and local day, each record id once."""
    once = readings.where("record_time IS NOT NULL").dropDuplicates(["record_id"])
    return (once.groupBy("user_id", local_date_ms("record_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max("bpm").alias("peak_bpm"),
                 ms_to_ts(F.min("record_time")).alias("first_at")))
