"""Toxic documents by a chain of classifiers over learned terms."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.common import top_k
from pulsegraph.functions.state import checkpoint_root
from pulsegraph.llm import runs
from pulsegraph.llm.linear import Logistic, out_of_fold, probability

_LETTER = runs.byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
# A word counts whole and by its beginnings, which inflected forms share.
_BEGINNINGS = (4, 5, 6)


def term_hashes(block: runs.Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of each word as arrays over all words, with the indexes of the
    words that have such a term."""
    starts, ends, _ = runs.find_runs(block, _LETTER)
    values = runs.lower_values()
    yield np.arange(len(starts)), runs.hash_runs(block.data, starts, runs.word_values(values, _LETTER))
    so_far = np.zeros(len(starts), np.uint64)
    for k in range(max(_BEGINNINGS)):
        longer = starts + k < ends
        so_far[longer] = so_far[longer] * np.uint64(0x100000001B3) + values[block.data[starts[longer] + k]]
        if k + 1 in _BEGINNINGS:
            own = np.flatnonzero(longer)
            yield own, runs.mix(so_far[own] + np.uint64(k + 1))


def _text_terms(docs: DataFrame) -> DataFrame:
    """Distinct terms of each text of (doc_id, label, text, lang)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in runs.blocks(batch.column(2)):
                first = runs.find_runs(block, _LETTER)[2]
                terms = list(term_hashes(block))
                rows = [np.unique(np.concatenate([t[slice(*np.searchsorted(w, (a, b)))] for w, t in terms]))
                        for a, b in zip(first[:-1], first[1:])]
                own = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array([r.view(np.int64) for r in rows], pa.list_(pa.int64())),
                     own.column(3)], ["doc_id", "label", "terms", "lang"])

    return docs.mapInArrow(found, "doc_id long, label int, terms array<long>, lang string")


class Chain:
    """Linear models for categories in order, each fed with those before it."""

    def __init__(self, features: np.ndarray, categories: list[np.ndarray], weight: np.ndarray):
        """Later models learn from out-of-fold probabilities of earlier
        categories, as good as those they will see for new documents."""
        self.models = []
        folds = np.arange(len(features)) % 5
        for target in categories:
            self.models.append(Logistic(features, target, weight=weight))
            logits = out_of_fold(features, target, folds, weight)
            features = np.column_stack((features, probability(logits).astype(features.dtype)))

    def predict(self, features: np.ndarray) -> list[np.ndarray]:
        out = []
        for model in self.models:
            out.append(model.predict(features))
            features = np.column_stack((features, out[-1]))
        return out


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", reject_from: float = 0.5, labelled_rows: int = 20_000,
                   terms: int = 256, least_score: float = 4.5, lang: str = "lang") -> DataFrame:
    """Probabilities that each document is toxic, and severely so.

    From at most ``labelled_rows`` labelled documents, toxic ones first up to half
    of them, the ``terms`` words and word beginnings that set toxic documents of
    a language apart most clearly are found. Their score must be at least
    ``least_score`` standard deviations, or half the best score that the
    language's number of toxic documents allows if that is less. Documents count in the models
    by the share of their class that was drawn. The first model of the chain predicts the label from them. The
    labels have no grades, so severe means toxic with at least as many such terms
    as the median toxic document; its model also gets the first one's result.

    Returns ``doc_id``, ``toxic_probability``, ``severe_probability`` and
    ``toxic`` (``toxic_probability`` of at least ``reject_from``), a row per input
    row. Whole texts are searched; a null or empty text has no terms. An id with
    contradictory labels counts as unlabelled. Without toxic labels no document
    is toxic.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/toxicity/{uuid.uuid4().hex}"
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(lang), F.lit("")).alias("lang"))
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).cast("long").alias("doc_id"))
             .agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low = high")
             .select("doc_id", F.col("low").cast("int").alias("label"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    there = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = {1: min(there.get(1, 0), labelled_rows // 2)}
    drawn[0] = min(there.get(0, 0), labelled_rows - drawn[1])
    clean, bad = (known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(drawn[c]) for c in (0, 1))
    known = clean.unionByName(bad)
    # At most labelled_rows rows of two numbers each are broadcast.
    sample = docs.join(F.broadcast(known), "doc_id").select("doc_id", "label", "text", "lang")
    _text_terms(sample).write.parquet(folder)
    sample = spark.read.parquet(folder)
    languages = sample.groupBy("lang").agg(F.avg("label").alias("share"), F.sum("label").alias("toxic"))
    counted = (sample.select("lang", "label", F.explode("terms").alias("term")).groupBy("lang", "term")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")).join(languages, "lang"))
    share = F.col("share")
    # The score of a term that all toxic documents of the language have, and no others.
    best = F.col("toxic") * (1 - share) / F.sqrt(F.col("toxic") * share * (1 - share) + 1)
    score = (F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    chosen = (counted.withColumn("score", score)
              .where((F.col("hits") > 1) & (F.col("score") >= F.least(F.lit(least_score), best / 2))))
    # The best terms of every language come before the next best of any.
    chosen = (top_k(chosen, ["lang"], [F.desc("score"), F.col("term")], terms, "place").groupBy("term")
              .agg(F.min("place").alias("place"), F.max("score").alias("score"))
              .orderBy("place", F.desc("score"), "term").limit(terms).select("term"))
    table = np.sort(chosen.toPandas()["term"].to_numpy(np.int64).view(np.uint64))
    model = _fit(sample, table, [there.get(c, 0) / max(1, drawn[c]) for c in (0, 1)]) if len(table) else None
    maybe = np.zeros(1 << 16, bool)
    maybe[(table & np.uint64(0xFFFF)).astype(np.int64)] = True

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2))]
            for block in runs.blocks(batch.column(1)):
                features = np.zeros((block.rows, len(table)))
                first = runs.find_runs(block, _LETTER)[2]
                for words, hashes in term_hashes(block):
                    likely = np.flatnonzero(maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
                    at = np.searchsorted(table, hashes[likely])
                    hit = (at < len(table)) & (table[np.minimum(at, len(table) - 1)] == hashes[likely]) \
                        if len(table) else np.zeros(0, bool)
                    rows = np.searchsorted(first, words[likely[hit]], "right") - 1 if len(table) else []
                    if len(rows):
                        features[rows, at[hit]] = 1
                found.append(np.column_stack(model.predict(features)) if model else np.zeros((block.rows, 2)))
            both = np.vstack(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(both[:, 0]), pa.array(both[:, 1])],
                                             ["doc_id", "toxic_probability", "severe_probability"])

    return (docs.mapInArrow(scored, "doc_id long, toxic_probability double, severe_probability double")
            .withColumn("toxic", F.col("toxic_probability") >= reject_from))


def _fit(sample: DataFrame, table: np.ndarray, weights: list[float]) -> Chain:
    wanted = F.array(*(F.lit(int(t)) for t in table.view(np.int64)))
    rows = sample.select("label", F.array_intersect("terms", wanted).alias("terms")).toArrow()
    features = np.zeros((rows.num_rows, len(table)), np.float32)
    for i, terms in enumerate(rows["terms"].to_pylist()):
        features[i, np.searchsorted(table, np.array(terms, np.int64).view(np.uint64))] = 1
    toxic = rows["label"].to_numpy().astype(float)
    hits = features.sum(1)
    return Chain(features, [toxic, toxic * (hits >= np.median(hits[toxic == 1]))],
                 np.where(toxic == 1, weights[1], weights[0]))
