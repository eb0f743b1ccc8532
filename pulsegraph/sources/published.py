"""A published table that keeps its recent versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.state import RunFolder
from pulsegraph.sources.sinks import upsert_keyed


class PublishedTable:
    """One table in a version per day, where each version is whole.

    Readers take the newest version, which is never changed or removed: a day's rows go to a new
    folder together with those of the version before, and only then may old versions go. The
    table removes nothing but versions that it published itself.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = RunFolder(spark, f"published/{name}")
        self.versions: dict[dt.date, DataFrame] = {}

    def newest(self) -> DataFrame | None:
        return self.versions[max(self.versions)] if self.versions else None

    def publish(self, day: dt.date, rows: DataFrame, key: str) -> bool:
        """Add a version for ``day`` in which ``rows`` replace earlier ones with the same ``key``.
        Days come in order; a day that has a version already is left as it is."""
        if self.versions and day <= max(self.versions):
            if day in self.versions:
                return False
            raise ValueError(f"{day} is before the newest version")
        new = upsert_keyed(self.newest(), rows.withColumn("published_on", F.lit(day)), key)
        self.versions[day] = self.folder.write(day.isoformat(), new)
        return True

    def prune(self, oldest: dt.date) -> list[dt.date]:
        """Delete the versions from before ``oldest`` and return their days. The newest stays."""
        gone = [day for day in sorted(self.versions)[:-1] if day < oldest]
        for day in gone:
            del self.versions[day]
            self.folder.drop(day.isoformat())
        return gone

    def summary(self) -> DataFrame:
        """Rows (``lists``) in each version that can be read, and those ``added`` on its day."""
        out = self.spark.createDataFrame([], "day date, lists bigint, added bigint")
        for day, rows in self.versions.items():
            out = out.unionByName(rows.agg(F.lit(day).alias("day"), F.count(F.lit(1)).alias("lists"),
                                           F.count(F.when(F.col("published_on") == F.lit(day), 1)).alias("added")))
        return out
