"""Jobs that write whole tables: a run for some days, a second erasure, a restarted stream."""

import shutil

from pyspark.sql import functions as F

from compare import rows_of_spark
from pulsegraph.operators import facts as operators
from pulsegraph.operators.erasure import without_users
from pulsegraph.plans import facts, privacy, streaming
from pulsegraph.sources.tables import Tables
from pulsegraph.streaming import heart_rates


def test_run_for_chosen_days_replaces_only_those(spark, root, tmp_path):
    table, days = str(tmp_path / "facts"), ("2025-06-10", "2025-06-12")
    full = facts.daily_user_facts(spark, root, table=table)
    want = rows_of_spark(full)
    part = [r for r in want if days[0] <= r[1] < days[1]]
    assert part and rows_of_spark(facts.daily_user_facts(spark, root, days, table)) == part
    assert rows_of_spark(spark.read.parquet(table).select(*full.columns)) == want
    # A day that has no rows any more is emptied.
    none = full.limit(0)
    assert operators.replace_days(none, table, days).count() == 0
    assert spark.read.parquet(table).count() == len(want) - len(part)


def test_second_erasure_changes_nothing(spark, root, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    first = {r.table_name: r for r in privacy.erase_idle_accounts(spark, root, out=once).collect()}
    assert first["accounts"].rows_removed and first["published_recs"].rows_changed
    users = spark.read.parquet(f"{once}/_erased/users")
    again = privacy.erase_idle_accounts(spark, once, users, out=twice).collect()
    assert [(r.rows_removed, r.rows_changed) for r in again] == [(0, 0)] * len(first)
    assert {r.table_name: r.rows_before for r in again} == \
        {n: r.rows_before - r.rows_removed for n, r in first.items()}


def test_log_lines_go_by_whole_runs_of_digits(spark):
    lines = spark.createDataFrame([("id=1080,", ), ("x1080y", ), ("11080", ), ("01080", ), (None, ), ("", )], "line string")
    users, posts = spark.range(1080, 1081).toDF("user_id"), spark.range(0).toDF("post_id")
    left = without_users("app_log_lines", lines, users, posts).collect()
    assert sorted(str(r.line) for r in left) == ["", "01080", "11080", "None"]


def test_alerts_restart_without_double_counting(spark, root, tmp_path):
    want = rows_of_spark(streaming.heart_rate_alerts(spark, root))
    t, inbox = Tables(spark, root), tmp_path / "inbox"
    inbox.mkdir()
    limits = heart_rates.heart_rate_limits(t.accounts, "2025-07-01")
    for name in ("a", "b"):  # the second file repeats every record of the first
        shutil.copy(t.path("wearable_records"), inbox / f"{name}.parquet")
        heart_rates.start_heart_rate_alerts(spark, str(inbox), limits, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert want and rows_of_spark(heart_rates.daily_alerts(spark.read.parquet(f"{tmp_path}/out"))) == want


def test_limit_follows_age(spark):
    born = [(1, "1995-08-01"), (2, "19950801"), (3, "2024-01-01"), (4, None)]
    limits = heart_rates.heart_rate_limits(spark.createDataFrame(born, "user_id long, birthday string"), "2025-07-01")
    assert {r.user_id: r.most for r in limits.collect()} == {1: 190, 2: 198, 3: 198, 4: 198}
    # Made-up readings: at a limit of 190, 190 is normal and 191 is high.
    rows = spark.createDataFrame([("a", 1, 7, 190), ("b", 1, 7, 191), ("c", 1, 6, 250), ("d", 9, 7, 250)],
                                 "record_id string, uid long, goal_type int, bpm long")
    records = rows.select("*", F.struct("bpm").alias("info"), F.lit(0).cast("long").alias("record_time")).drop("bpm")
    assert [r.record_id for r in heart_rates.high_readings(records, limits).collect()] == ["b"]
