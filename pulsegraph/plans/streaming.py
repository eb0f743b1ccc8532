"""Streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsegraph.functions.state import checkpoint_root, is_folder
from pulsegraph.sources.tables import Tables
from pulsegraph.streaming import heart_rates
from pulsegraph.streaming import likes as S


def _stream_source(tables: Tables, name: str) -> tuple[str, str]:
    """Folder and file names to stream a table from; it may be one file or a folder of part files."""
    path = tables.path(name)
    return (path, "*.parquet") if is_folder(tables.spark, path) else (tables.root, f"{name}.parquet")


def stream_hourly_post_likes(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Run the hourly like-count stream over ``post_likes`` until it has read
    everything available, then return the hourly totals.

    State and outputs live under ``run_dir`` (default: a new folder in the
    shared checkpoint root); rerunning with the same ``run_dir`` resumes from
    its checkpoint without counting anything twice.
    """
    base = run_dir or f"{checkpoint_root(spark)}/hourly_likes/{uuid.uuid4().hex}"
    folder, files = _stream_source(Tables(spark, root), "post_likes")
    query = S.start_hourly_like_stream(spark, folder, f"{base}/out", f"{base}/checkpoint", file_glob=files)
    query.awaitTermination()
    return S.hourly_like_counts(spark, f"{base}/out")


def heart_rate_alerts(spark: SparkSession, root: str, run_dir: str | None = None, as_of: str = "2025-07-01") -> DataFrame:
    """Warn users of heart rates above the maximum for their age on ``as_of``.

    Streams ``wearable_records`` until everything available is read, then returns the high readings of
    each user and local day. ``run_dir`` works as in the like stream; single alerts are in its folder
    ``alerts`` as soon as their reading is read."""
    base = run_dir or f"{checkpoint_root(spark)}/heart_rate_alerts/{uuid.uuid4().hex}"
    tables = Tables(spark, root)
    folder, files = _stream_source(tables, "wearable_records")
    limits = heart_rates.heart_rate_limits(tables.accounts, as_of)
    heart_rates.start_heart_rate_alerts(spark, folder, limits, f"{base}/alerts", f"{base}/checkpoint", files).awaitTermination()
    return heart_rates.daily_alerts(spark.read.parquet(f"{base}/alerts"))


# Reference SQL (DuckDB) over views named like the tables.
STREAM_HOURLY_POST_LIKES_SQL = """
SELECT post_id, date_trunc('hour', liked_at) AS hour_start,
       count(DISTINCT (user_id, liked_at)) AS likes, count(DISTINCT user_id) AS likers
FROM post_likes WHERE received_at <= liked_at + INTERVAL 24 HOUR GROUP BY 1, 2
"""

HEART_RATE_ALERTS_SQL = """
WITH a AS (SELECT user_id, CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                THEN 2025 - CAST(birthday[1:4] AS INT) + CAST('07-01' > birthday[6:] AS INT) END AS age FROM accounts),
r AS (SELECT DISTINCT record_id, uid AS user_id, record_time, info.bpm AS bpm FROM wearable_records WHERE goal_type = 7)
SELECT user_id, CAST(make_timestamp(record_time * 1000) + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS readings,
       max(bpm) AS peak_bpm, make_timestamp(min(record_time) * 1000) AS first_at
FROM r JOIN a USING (user_id)
WHERE bpm > 220 - CASE WHEN age BETWEEN 10 AND 130 THEN age ELSE 22 END GROUP BY 1, 2
"""
