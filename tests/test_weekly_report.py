"""The weekly health report is one JSON document per user; every field must
equal the job that computes that metric on its own (those jobs are checked
against reference SQL), and a metric a user lacks is absent from the
document."""

import json
import os

import pytest

from pulsegraph.plans import health


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_fields_equal_the_metric_jobs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = {r.uid: json.loads(r.json) for r in health.weekly_health_report(spark, root).collect()}

    def by_uid(df, key="uid"):
        return {r[key]: r for r in df.collect()}

    steps = by_uid(health.weekly_step_totals(spark, root))
    dist = by_uid(health.weekly_distance(spark, root))
    kcal = by_uid(health.calories_burned(spark, root))
    hr = by_uid(health.heart_rate_summary(spark, root))
    act = by_uid(health.activity_time(spark, root))
    rank = by_uid(health.step_rank_in_followees(spark, root), "user_id")
    pct = by_uid(health.step_percentile(spark, root), "user_id")
    trend = by_uid(health.step_trend(spark, root))

    users = set(steps) | set(kcal) | set(hr) | set(act)
    assert set(docs) == users
    for uid, doc in docs.items():
        assert doc["uid"] == uid and doc["report_date"] == "2025-06-30"
        assert ("total_step" in doc) == (uid in steps)
        if uid in steps:
            assert doc["total_step"] == steps[uid].total_step
            assert doc["user_distance"] == pytest.approx(dist[uid].km)
            assert doc["user_daily_max_distance"]["km"] == pytest.approx(dist[uid].max_km)
            assert [t["steps"] for t in doc["step_trend"]] == [t.steps for t in trend[uid].trend]
        assert ("user_calories" in doc) == (uid in kcal)
        if uid in kcal:
            assert doc["user_calories"] == pytest.approx(kcal[uid].kcal)
        assert ("user_heart_ratio" in doc) == (uid in hr)
        if uid in hr:
            got = doc["user_heart_ratio"]
            assert (got["min"], got["max"]) == (hr[uid].min_bpm, hr[uid].max_bpm)
            assert got["mean"] == pytest.approx(hr[uid].mean_bpm)
            assert doc["info_user_heart_ratio_mean"] == pytest.approx(hr[uid].cohort_mean)
        assert doc.get("activity_time") == (act[uid].duration if uid in act else None)
        assert doc.get("ranking_in_following") == (rank[uid].rank if uid in rank else None)
        assert doc.get("user_step_rank_ratio") == (pct[uid].pct if uid in pct else None)
