"""Durable state for iterative and incremental jobs.

Iterative graph jobs write every round to the shared checkpoint folder named
by ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). A
round is complete once its ``_SUCCESS`` marker exists, so a stopped run that
is restarted with the same ``run_id`` resumes after its last complete round,
and lineage never grows past one round.

Incremental daily jobs keep one snapshot folder per run key; every write is
a new version folder that becomes visible only through its marker, so a
failed run can simply be redone.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for job state.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory. On
    a cluster one of them must name shared storage, so a missing setting is
    an error there; a local session falls back to a folder under the SQL
    warehouse and registers it as the context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_pulsegraph_state"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_state(spark: SparkSession, job: str, root: str) -> str:
    """Default folder for what ``job`` keeps or publishes about the tables under
    ``root``. Other tables have another folder, so their states never mix."""
    return f"{checkpoint_root(spark)}/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


class RoundStore:
    """Per-round state of an iterative job under the checkpoint root. A named run belongs to its
    ``source``: the same name with other rows is another run."""

    def __init__(self, spark: SparkSession, job: str, run_id: str | None = None, source: DataFrame | None = None):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex
        if run_id and source is not None:
            rows, total = source.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)"))).first()
            self.run_id += f"-{rows}-{total or 0}"
        self.base = f"{checkpoint_root(spark)}/{job}/{self.run_id}"

    def _round_path(self, n: int) -> str:
        return f"{self.base}/round={n:05d}"

    def last_complete(self) -> int | None:
        done = [int(name.split("=")[1]) for name in list_children(self.spark, self.base)
                if name.startswith("round=")
                and path_exists(self.spark, f"{self._round_path(int(name.split('=')[1]))}/_SUCCESS")]
        return max(done) if done else None

    def write(self, n: int, df: DataFrame) -> DataFrame:
        path = self._round_path(n)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, n: int) -> DataFrame:
        return self.spark.read.parquet(self._round_path(n))


class SnapshotStore:
    """Keyed snapshots (one per run key, e.g. a day) of a carried state.

    Every write of a key goes to a new version folder under ``run=<key>``;
    a version counts only once Spark's commit has written its ``_SUCCESS``
    marker, and readers take the newest complete version. A failed or
    repeated run therefore never damages the state another run reads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _key_path(self, key: str) -> str:
        return f"{self.path}/run={key}"

    def _versions(self, key: str) -> list[str]:
        base = self._key_path(key)
        return [name for name in list_children(self.spark, base)
                if name.startswith("v=") and path_exists(self.spark, f"{base}/{name}/_SUCCESS")]

    def keys(self) -> list[str]:
        return [name.split("=", 1)[1] for name in list_children(self.spark, self.path)
                if name.startswith("run=") and self._versions(name.split("=", 1)[1])]

    def latest_before(self, key: str) -> str | None:
        earlier = [k for k in self.keys() if k < key]
        return max(earlier) if earlier else None

    def location(self, key: str) -> str:
        """Folder of the newest complete version of ``key``."""
        versions = self._versions(key)
        if not versions:
            raise FileNotFoundError(f"no complete snapshot for {key!r} under {self.path}")
        return f"{self._key_path(key)}/{max(versions)}"

    def read(self, key: str) -> DataFrame:
        return self.spark.read.parquet(self.location(key))

    def write(self, key: str, df: DataFrame) -> DataFrame:
        """Write the state of run ``key`` as a new version and return it."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._key_path(key)}/{version}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


class RunFolder:
    """Tables that one run of a job writes for itself under the checkpoint root.

    Every run has a new folder, so tables of other runs are never read or
    replaced. ``drop`` removes a table once later ones no longer need it, and only
    one that this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back from storage."""
        schema = df.schema
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        self._written.add(name)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        if name in self._written:
            self._written.remove(name)
            fs, jpath = _fs_and_path(self.spark, f"{self.path}/{name}")
            fs.delete(jpath, True)
