"""Named jobs over the tables of a text corpus.

Each reads ``documents``, ``embeddings`` or ``labels`` under a folder, applies one
operator to the whole table and returns its result, with digests in place of
long values where a reader only needs to compare them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.llm.byte_pairs import encode_texts
from pulsegraph.llm.codebooks import compress
from pulsegraph.llm.mixing import fair_mix
from pulsegraph.llm.neighbours import NeighbourGraph
from pulsegraph.llm.ngram_join import near_duplicates
from pulsegraph.llm.packing import pack
from pulsegraph.llm.quality import score_quality
from pulsegraph.llm.sharding import shard_records
from pulsegraph.llm.tokens import count_tokens
from pulsegraph.llm.toxicity import score_toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str, every: int = 20, k: int = 20) -> DataFrame:
    """For each row of ``embeddings`` whose id is divisible by ``every``, the ``k``
    other rows with the largest inner product: query_id, rank, vec_id, score."""
    vectors = _table(spark, root, "embeddings")
    graph = NeighbourGraph(vectors, degree=32, most=k)
    return graph.search(vectors.where(F.col("vec_id") % every == 0), k, beam=128, expand=32)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles:
    doc_id, n_shingles, component_id."""
    return near_duplicates(_table(spark, root, "documents"), words=4, percent=85)


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """All documents spread over shards of nearly equal bytes. ``slot`` is a
    document's place in its shard. Growing by a shard follows the published
    slot map, not the id alone, so ``grown_shard`` is null."""
    placed = shard_records(_table(spark, root, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 2048 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json", tokenizers), limit=2048)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality of every document, learned from ``labels``."""
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in training windows of 1024 ids,
    with a checksum of each piece's ids."""
    pieces = pack(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), window=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes from
    every document."""
    return fair_mix(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels``."""
    return score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document in the byte-level vocabulary for many languages, with
    digests of the ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    both = encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks, decoded="decoded")
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as eight codes of one of 16 entries, with its error and that of all
    vectors with its label."""
    codes, books = compress(_table(spark, root, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    written = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", written.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
