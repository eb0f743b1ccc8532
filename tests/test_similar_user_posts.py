from pulsegraph.functions.common import tasks_for
from pulsegraph.operators import posts as P


def test_tasks_follow_the_posts_to_rank(spark, monkeypatch):
    asked = []

    def counted(session, pairs):
        asked.append(pairs)
        return tasks_for(session, pairs)

    monkeypatch.setattr(P, "tasks_for", counted)
    similar = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 12)], "user_id bigint, similar_id bigint")
    posts = spark.createDataFrame([(100, 10, "card"), (101, 10, "card"), (102, 11, "card"), (103, 11, "video")],
                                  "post_id bigint, owner_id bigint, type string")
    likes = spark.createDataFrame([(u, p) for u in range(6) for p in range(100, 104)], "user_id bigint, post_id bigint")
    got = P.similar_user_posts(similar, posts, likes).collect()
    assert sorted(map(tuple, got)) == [(1, 100, 6), (1, 101, 6), (1, 102, 6), (2, 100, 6), (2, 101, 6)]
    assert asked == [5]
