"""Published who-to-follow lists: audit by date, versions, and typed feedback. All rows
are made up for the tests."""

import contextlib
import datetime as dt
import io
import json

import pytest

from pulsegraph.operators import social
from pulsegraph.plans import health
from pulsegraph.sources.published import PublishedTable

UTC = dt.timezone.utc
PUBLISHED = dt.datetime(2025, 5, 10, 19, 0, tzinfo=UTC)
SECOND = dt.timedelta(seconds=1)


def test_audit_counts_only_what_was_known_at_publication(spark):
    lists = spark.createDataFrame([(1, [None, 2, 3, 1, 2, 4, 5], PUBLISHED), (2, None, PUBLISHED), (3, [], PUBLISHED)],
                                  "user_id bigint, candidates array<bigint>, published_at timestamp")
    follows = spark.createDataFrame([(2, 1, PUBLISHED - SECOND), (2, 1, PUBLISHED - 2 * SECOND), (3, 1, PUBLISHED),
                                     (4, 1, PUBLISHED + SECOND), (1, 5, PUBLISHED - SECOND)],
                                    "leader_id bigint, follower_id bigint, followed_at timestamp")
    dislikes = spark.createDataFrame([(1, 2, PUBLISHED - SECOND), (1, 5, PUBLISHED), (1, 9, PUBLISHED - SECOND)],
                                     "user_id bigint, candidate_id bigint, logged_at timestamp")
    got = sorted(map(tuple, social.published_rec_audit(lists, follows, dislikes).collect()))
    assert got == [(1, 1, "self", 4), (1, 2, "disliked", 2), (1, 2, "followed", 2)]


def test_old_versions_go_and_the_newest_stays(spark):
    table = PublishedTable(spark, "lists")
    day = [dt.date(2025, 5, d) for d in range(1, 32)]

    def rows(*users):
        return spark.createDataFrame([(u, [1]) for u in users], "user_id bigint, candidates array<bigint>")

    for n, users in ((1, (1, 2)), (2, (3,)), (8, (1, 4)), (10, (5,))):
        assert table.publish(day[n - 1], rows(*users), "user_id")
        assert not table.publish(day[n - 1], rows(9), "user_id")
        table.prune(day[n - 1] - dt.timedelta(days=7))
        if n == 8:
            assert sorted(table.versions) == [day[0], day[1], day[7]]
    assert sorted(map(tuple, table.summary().collect())) == [(day[7], 4, 2), (day[9], 5, 1)]
    assert sorted(r.user_id for r in table.newest().collect()) == [1, 2, 3, 4, 5]
    assert table.prune(dt.date(2030, 1, 1)) == [day[7]] and table.newest().count() == 5
    with pytest.raises(ValueError):
        table.publish(day[0], rows(1), "user_id")
    assert spark.read.parquet(table.folder.path + "/2025-05-10").count() == 5
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(table.folder.path + "/2025-05-01")


def test_a_new_sport_plan_replaces_the_old_one(spark, root, tmp_path):
    folder = str(tmp_path / "plans")
    first = {r.user_id: r.mask for r in health.sport_plans(spark, root, folder).collect()}
    health.sport_plans(spark, root, folder)
    versions = sorted((tmp_path / "plans" / "run=all").iterdir())
    assert len(versions) == 2
    plans = {r.user_id: [i["sport"] for i in r["items"]] for r in spark.read.parquet(str(versions[-1])).collect()}
    assert plans.keys() == first.keys() and spark.read.parquet(str(versions[-1])).count() == len(plans)
