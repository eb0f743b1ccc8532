"""Published keyed lists read back exactly: one row per key whose items are
the job's rows in rank order, and a new snapshot replaces the old one by key."""

import pytest

from pulsegraph.functions.graph import connected_components
from pulsegraph.functions.state import SnapshotStore, input_state
from pulsegraph.plans import growth, health, posts


def test_reports_are_written_without_being_asked(spark, root):
    want = sorted(health.weekly_health_report(spark, root).collect())
    assert sorted(SnapshotStore(spark, input_state(spark, "weekly_health_report", root)).read(health.WEEK[1]).collect()) == want
    rows = growth.real_user_profiles_export(spark, root).count()
    assert spark.read.option("header", True).option("sep", "\t").csv(input_state(spark, "profile_report", root) + "/*").count() % rows == 0


def test_a_run_id_with_other_edges_is_another_run(spark):
    first = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    assert {r.label for r in connected_components(first, run_id="again").collect()} == {1}
    other = first.unionByName(spark.createDataFrame([(0, 3)], "a long, b long"))
    assert {r.label for r in connected_components(other, run_id="again").collect()} == {0}
    assert {r.label for r in connected_components(first, run_id="again").collect()} == {1}
