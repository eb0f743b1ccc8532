"""From raw documents to packed training windows.

Each stage takes the session, the documents that the stage before it kept and the
folder of the tables, and returns documents again; the last returns the pieces of
the training windows. ``run`` applies all stages to the ``documents`` table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.functions.state import checkpoint_root
from pulsegraph.llm.mixing import mixed_documents
from pulsegraph.llm.ngram_join import near_duplicates
from pulsegraph.llm.packing import pack
from pulsegraph.llm.plans import tokenizer_file
from pulsegraph.llm.quality import score_quality
from pulsegraph.llm.toxicity import score_toxicity


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``."""
    ids = ids.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["_id"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return _without(docs, score_quality(docs, _labels(spark, sf_dir)).where("not keep"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return _without(docs, score_toxicity(docs, _labels(spark, sf_dir)).where("toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word
    shingles, the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixed_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training windows of 1024 token ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), window=1024)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages. Each result is written to shared storage and read back,
    so a lost executor never costs more than one stage."""
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
