"""Stateful jobs and sinks: day-by-day runs with durable state agree with the
one-pass backfills, reruns of a day give the same state, written reports
read back exactly, and the like stream restarts without counting twice."""

import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from compare import rows_of_spark
from pulsegraph.functions.state import SnapshotStore
from pulsegraph.plans import growth, health, posts, streaming
from pulsegraph.sources import wearables
from pulsegraph.streaming import likes as S


def test_daily_high_water_runs_match_backfill(spark, root, tmp_path):
    state_dir = str(tmp_path / "high_water")
    daily = posts.run_like_high_water(spark, root, state_dir)
    assert rows_of_spark(daily.select("owner_id", "class", "max_likes")) == \
        rows_of_spark(posts.like_high_water(spark, root))
    # a resumed backfill skips the written days and ends in the same state
    resumed = posts.run_like_high_water(spark, root, state_dir)
    assert rows_of_spark(resumed) == rows_of_spark(daily)


def test_trending_run_writes_its_lists_and_state(spark, root, tmp_path):
    out = str(tmp_path)
    got = posts.hot_post_scores(spark, root, out)
    assert rows_of_spark(SnapshotStore(spark, f"{out}/trending").read(posts.TRENDING_END)) == rows_of_spark(got)
    by_category = SnapshotStore(spark, f"{out}/by_category").read(posts.TRENDING_END)
    assert rows_of_spark(by_category) == rows_of_spark(posts.hot_posts_by_category(spark, root))
    water = SnapshotStore(spark, f"{out}/high_water").read(posts.TRENDING_END)
    assert water.select("owner_id").distinct().count() == got.count()


def _followee_lists(follow_edges: pd.DataFrame, likes: pd.DataFrame) -> dict:
    f = follow_edges[["leader_id", "follower_id"]].drop_duplicates()
    liked = likes[["user_id", "post_id"]].drop_duplicates()
    j = f.merge(liked, left_on="leader_id", right_on="user_id")
    counts = j.groupby(["follower_id", "post_id"]).leader_id.nunique().reset_index(name="n")
    mine = set(map(tuple, liked[["user_id", "post_id"]].values))
    out = {}
    for user, grp in counts.groupby("follower_id"):
        if user < 1075:
            continue
        grp = grp[[(user, p) not in mine for p in grp.post_id]]
        grp = grp.sort_values(["n", "post_id"], ascending=[False, True]).head(20)
        out[user] = list(grp.post_id)
    real_followers = {u for u in f.follower_id if u >= 1075}
    return {u: out.get(u, []) for u in real_followers}


def test_publish_upsert_matches_brute_force(spark, root, tmp_path):
    got = posts.publish_post_recs_upsert(spark, root, target=str(tmp_path / "recs"))
    fe = pd.read_parquet(os.path.join(root, "follow_edges.parquet"))
    lk = pd.read_parquet(os.path.join(root, "post_likes.parquet"))
    run1 = _followee_lists(fe, lk[lk.liked_at < pd.Timestamp("2025-04-01", tz="UTC")])
    run2 = _followee_lists(fe, lk)
    want = {u: (v, 1) for u, v in run1.items() if v}
    want.update({u: (v, 2) for u, v in run2.items() if v})
    have = {r.user_id: (list(r.posts), r.run) for r in got.collect()}
    assert have == want
    # the snapshot on disk is what the job returned
    back = SnapshotStore(spark, str(tmp_path / "recs")).read("2")
    assert rows_of_spark(back) == rows_of_spark(got)


def test_profile_export_round_trips_through_tsv(spark, root, tmp_path):
    out = str(tmp_path / "profiles")
    df = growth.real_user_profiles_export(spark, root, out=out)
    back = (spark.read.option("sep", "\t").option("header", "true").schema(df.schema).csv(out))
    assert rows_of_spark(back) == rows_of_spark(df)


def test_weekly_report_overwrites_only_its_week(spark, root, tmp_path):
    out = str(tmp_path / "weekly")
    report = health.weekly_health_report(spark, root, out=out)
    n = report.count()
    other = report.limit(3)
    health.H.write_weekly_report(other, out, "2025-06-23")
    health.H.write_weekly_report(report, out, "2025-06-30")
    back = spark.read.json(out)
    per_week = {r.report_date.isoformat() if hasattr(r.report_date, "isoformat") else str(r.report_date): r["count"]
                for r in back.groupBy("report_date").count().collect()}
    assert per_week == {"2025-06-23": 3, "2025-06-30": n}


def test_step_quarantine_and_activity_cover_every_step_upload(spark, root, tmp_path):
    records = wearables.read_records(spark, os.path.join(root, "wearable_records.parquet"))
    kept = wearables.step_activity(records)
    bad = wearables.step_quarantine(records)
    steps_uploads = records.where(F.col("goal_type") == wearables.STEPS)
    assert kept.count() + bad.count() == steps_uploads.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert kept.where(F.col("steps") <= 0).count() == 0
    out = str(tmp_path / "steps")
    health.normalize_step_activity(spark, root, out)
    assert spark.read.parquet(f"{out}/quarantine").count() == bad.count()
    back = spark.read.parquet(f"{out}/activity")
    assert "local_date" in back.columns
    assert back.count() == kept.count()


def test_like_stream_matches_batch_and_restarts_without_double_counting(spark, root, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    likes = spark.read.parquet(os.path.join(root, "post_likes.parquet"))
    # split the like table into two arrival files by received_at
    cut = likes.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    likes.where(F.col("received_at") < cut).write.parquet(str(src / "part1"))
    likes.where(F.col("received_at") >= cut).write.parquet(str(src / "part2_tmp"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for f in os.listdir(src / "part1"):
        if f.endswith(".parquet"):
            shutil.copy(src / "part1" / f, inbox / f"a-{f}")
    S.start_hourly_like_stream(spark, str(inbox), out, ckpt).awaitTermination()
    # second arrival; the restarted query reads only the new files
    for f in os.listdir(src / "part2_tmp"):
        if f.endswith(".parquet"):
            shutil.copy(src / "part2_tmp" / f, inbox / f"b-{f}")
    S.start_hourly_like_stream(spark, str(inbox), out, ckpt).awaitTermination()
    # a third start with nothing new changes nothing
    S.start_hourly_like_stream(spark, str(inbox), out, ckpt).awaitTermination()
    got = S.hourly_like_counts(spark, out)
    want = S.hourly_like_counts_batch(likes)
    assert rows_of_spark(got) == rows_of_spark(want)
    # the registered job gives the same totals over the table file
    assert rows_of_spark(streaming.stream_hourly_post_likes(spark, root)) == rows_of_spark(want)
