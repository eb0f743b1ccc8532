"""Streaming like counts per post and hour.

Likes arrive in server order (``received_at``); each row carries its event
time ``liked_at``. A row counts only if it arrived at most ``lateness``
after the like. Exact repeats are dropped with watermarked de-duplication
state, so state is evicted once the watermark passes the like time. Each
micro-batch writes its distinct (post, hour, user) like counts under its
batch id, which makes a replayed batch overwrite itself rather than count
twice; the hourly totals are an aggregate over those batch outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

LIKE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("liked_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
])


def on_time_likes(likes: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Likes that arrived at most ``lateness_hours`` after they were made."""
    limit = F.timestamp_micros(F.unix_micros("liked_at") + F.lit(lateness_hours * 3_600_000_000))
    return likes.where(F.col("received_at") <= limit)


def hour_start(ts: str) -> F.Column:
    """Start of the UTC hour containing ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)


def _batch_counts(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("post_id", hour_start("liked_at").alias("hour_start"), "user_id")
            .agg(F.count_distinct("liked_at").alias("n")))


def start_hourly_like_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                             lateness_hours: int = 24, available_now: bool = True,
                             files_per_trigger: int | None = None,
                             file_glob: str | None = None) -> StreamingQuery:
    """Start the streaming job from Parquet files in the folder ``source``
    (only names matching ``file_glob`` when given).

    ``out`` receives one folder per micro-batch; ``checkpoint`` holds the
    offsets and de-duplication state, so a restarted query resumes exactly
    where it stopped.
    """
    reader = spark.readStream.schema(LIKE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    deduped = (on_time_likes(stream, lateness_hours)
               .withWatermark("liked_at", f"{lateness_hours + 1} hours")
               .dropDuplicates(["post_id", "user_id", "liked_at"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _batch_counts(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_like_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly totals from the batch outputs under ``out``."""
    rows = spark.read.parquet(out)
    return (rows.groupBy("post_id", "hour_start")
            .agg(F.sum("n").alias("likes"), F.count_distinct("user_id").alias("likers")))


def hourly_like_counts_batch(likes: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """The same totals computed in one batch pass, for backfills and checks."""
    kept = on_time_likes(likes, lateness_hours).select("post_id", "user_id", "liked_at").distinct()
    return (kept.groupBy("post_id", hour_start("liked_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("likes"), F.count_distinct("user_id").alias("likers")))
