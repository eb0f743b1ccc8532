"""Inputs that once ended a job or changed its result."""

from pulsegraph.functions.graph import connected_components
from pulsegraph.operators import  health
from pulsegraph.plans import posts, streaming


def test_user_with_only_zero_steps_has_no_plan(spark):
    rows = spark.sql("""SELECT 1075L AS uid, 3 AS goal_type, 'health' AS device,
        named_struct('records', array(named_struct('step', 0L), named_struct('step', 0L))) AS info""")
    assert health.hourly_step_plan(rows).collect() == []


def test_high_water_does_not_depend_on_the_session_zone(spark, root):
    want = sorted(posts.like_high_water(spark, root).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert sorted(posts.like_high_water(spark, root).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_like_stream_reads_a_table_of_part_files(spark, root, tmp_path):
    spark.read.parquet(f"{root}/post_likes.parquet").repartition(3).write.parquet(f"{tmp_path}/post_likes.parquet")
    want = streaming.stream_hourly_post_likes(spark, root)
    got = streaming.stream_hourly_post_likes(spark, str(tmp_path))
    assert sorted(got.collect()) == sorted(want.collect())


def test_components_of_a_long_chain_a_hub_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(1000, 1400)] + [(1399, 3), (77, 77)]
    got = {r.v: r.label for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == ({i: 100 for i in range(100, 161)} | {i: 3 for i in [3, 5, *range(1000, 1400)]} | {77: 77})
