"""Access to the raw tables of the app, one Parquet dataset per table.

Reads are lazy: every job selects only the columns it needs and filters on
raw columns, so Catalyst prunes columns and pushes predicates into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "accounts", "follow_edges", "posts", "post_likes", "topics", "goal_log",
    "wearable_records", "login_log", "chat_messages", "social_log",
    "flag_list", "app_log_lines", "published_recs", "position_log",
)


class Tables:
    """Lazy handles on the tables stored under ``root`` as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @cached_property
    def follow_edges(self) -> DataFrame:
        return self.read("follow_edges")

    @cached_property
    def posts(self) -> DataFrame:
        return self.read("posts")

    @cached_property
    def post_likes(self) -> DataFrame:
        return self.read("post_likes")

    @cached_property
    def topics(self) -> DataFrame:
        return self.read("topics")

    @cached_property
    def goal_log(self) -> DataFrame:
        return self.read("goal_log")

    @cached_property
    def wearable_records(self) -> DataFrame:
        return self.read("wearable_records")

    @cached_property
    def login_log(self) -> DataFrame:
        return self.read("login_log")

    @cached_property
    def chat_messages(self) -> DataFrame:
        return self.read("chat_messages")

    @cached_property
    def social_log(self) -> DataFrame:
        return self.read("social_log")

    @cached_property
    def flag_list(self) -> DataFrame:
        return self.read("flag_list")

    @cached_property
    def app_log_lines(self) -> DataFrame:
        return self.read("app_log_lines")

    @cached_property
    def position_log(self) -> DataFrame:
        return self.read("position_log")

    @cached_property
    def published_recs(self) -> DataFrame:
        return self.read("published_recs")
