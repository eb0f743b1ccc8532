"""Document quality by co-training on two views of each document."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.state import checkpoint_root
from pulsegraph.llm import runs
from pulsegraph.llm.linear import Logistic, out_of_fold, probability

_CLASSES = [runs.byte_class(b) for b in (
    bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(48, 58)), b".!?", b",;:'\"()-",
    b"#$%&*@^~<>|{}[]\\/_=+", bytes(range(128, 256)))]
_SYMBOL = runs.byte_class(b"#$%&*@^~<>|{}[]\\/_=+!")
_UPPER = _CLASSES[1]
CONTENT_FEATURES = 2 * (len(_CLASSES) + 7)


def content_features(block: runs.Block) -> np.ndarray:
    """What the characters and words of each text are like, as shares."""
    size = np.maximum(block.lengths(), 1)

    def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return np.diff(total[bounds])

    shares = [per_text(member[block.data], block.offsets) / size for member in _CLASSES]
    starts, ends, first = runs.find_runs(block, runs.WORD)
    words = np.maximum(np.diff(first), 1)
    hashes = runs.hash_runs(block.data, starts, runs.word_values(runs.lower_values(), runs.WORD))
    lengths = ends - starts
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    odd_end = _SYMBOL[block.data[ends - 1]] if len(ends) else np.zeros(0, bool)
    shout = _UPPER[block.data[starts]] & _UPPER[block.data[np.minimum(starts + 1, ends - 1)]] if len(ends) else odd_end
    shares += [per_text(x, first) / words for x in (again, odd_end, shout, lengths == 1, lengths > 15)]
    shares += [per_text(lengths, first) / words / 10, np.log1p(np.diff(first)) / 10]
    # Roots let a linear model tell a little of something from none.
    return np.column_stack([*shares, *map(np.sqrt, shares)])


def measure(docs: DataFrame, doc_id: str, text: str, lang: str, source: str) -> DataFrame:
    """One pass over whole texts: (doc_id, content, page), the features of both
    views. ``page`` knows the source, the language, the length and the layout in
    lines, but no word of the text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, layout = [], []
            for block in runs.blocks(batch.column(3)):
                content.append(content_features(block))
                lines = np.concatenate(([0], np.cumsum(block.data == 10, dtype=np.int64)))
                lines = np.diff(lines[block.offsets]) + 1
                layout.append(np.column_stack((np.log1p(block.lengths()), np.log(lines),
                                               np.log1p(block.lengths() / lines))))
            if not content:
                continue
            flags = np.zeros((batch.num_rows, 32))
            for column, first, buckets in ((1, 0, 8), (2, 8, 24)):
                flags[np.arange(batch.num_rows), first + np.array(batch.column(column)) % buckets] = 1
            page = np.hstack((*[np.vstack(layout)], flags))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(x.astype(np.float32)), pa.list_(pa.float32()))
                                    for x in (np.vstack(content), page))], ["doc_id", "content", "page"])

    bucket = [F.pmod(F.xxhash64(c), F.lit(1 << 20)).cast("int").alias(c) for c in ("lang", "source")]
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).alias("lang"),
                        F.col(source).alias("source"), F.col(text).alias("text"))
            .select("doc_id", *bucket, "text")
            .mapInArrow(measured, "doc_id long, content array<float>, page array<float>"))


class CoTrained:
    """Two classifiers that taught each other, and how their views combine."""

    def __init__(self, content: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = 4,
                 confidence: float = 0.99, share: float = 0.2):
        """``label`` is 1, 0 or -1 for unknown. In each round either view labels
        the unknown rows that it is most sure of, at most ``share`` of them, for
        the other view to learn from. It only gives labels of a class for which
        its like answers about known rows, from models that did not see them,
        were right in at least ``confidence`` of cases."""
        views = [content, page]
        taught = [label.copy(), label.copy()]
        for _ in range(rounds):
            given = [self._confident(v, t, label, confidence) for v, t in zip(views, taught)]
            for (logits, sure), taker in zip(given, (1, 0)):
                new = np.flatnonzero(sure & (taught[taker] < 0))
                new = new[np.argsort(-np.abs(logits[new]), kind="stable")][:int(share * (label < 0).sum())]
                taught[taker][new] = logits[new] > 0
        self.models = [Logistic(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught)]
        # Logits of known rows from models that did not see them, to calibrate.
        known = label >= 0
        folds = np.arange(len(label)) % 5
        both = np.zeros((known.sum(), 2))
        for i, (v, t) in enumerate(zip(views, taught)):
            rows = t >= 0
            logits = np.zeros(len(label))
            logits[rows] = out_of_fold(v[rows], t[rows], folds[rows])
            both[:, i] = logits[known]
        self.joint = Logistic(np.clip(both, -12, 12), label[known])

    @staticmethod
    def _confident(view: np.ndarray, taught: np.ndarray, label: np.ndarray,
                   confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """Logits of all rows, and which of them are sure enough to teach."""
        rows = taught >= 0
        logits = Logistic(view[rows], taught[rows]).logits(view)
        known = np.flatnonzero(label >= 0)
        tried = np.zeros(len(label))
        tried[rows] = out_of_fold(view[rows], taught[rows], (np.arange(len(label)) % 5)[rows])
        sure = np.zeros(len(label), bool)
        for sign, answer in ((1, 1), (-1, 0)):
            own = known[np.argsort(-sign * tried[known], kind="stable")]
            right = np.cumsum(label[own] == answer) / np.arange(1, len(own) + 1)
            enough = np.flatnonzero((right >= confidence) & (np.arange(len(own)) >= 50))
            if len(enough):
                sure |= sign * logits >= max(0.0, sign * tried[own[enough[-1]]])
        return logits, sure

    def predict(self, content: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Joint probability of good quality, and that of each view."""
        both = np.column_stack([m.logits(v) for m, v in zip(self.models, (content, page))])
        return self.joint.predict(np.clip(both, -12, 12)), probability(both[:, 0]), probability(both[:, 1])


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  lang: str = "lang", source: str = "source", label: str = "quality", keep_from: float = 0.5,
                  labelled_rows: int = 20_000, unlabelled_rows: int = 20_000) -> DataFrame:
    """Probability that each document is of good quality, learned from labels.

    One classifier sees the text's characters and words, the other the page's
    source, language and layout. They exchange confident labels for documents
    without one over some rounds, and a third model weighs their calibrated
    results. Fitting uses at most ``labelled_rows`` and ``unlabelled_rows``
    documents, drawn by a hash of the id; every document is measured and scored.

    Returns ``doc_id``, ``quality``, ``content_quality``, ``page_quality`` and
    ``keep`` (``quality`` of at least ``keep_from``), a row per input row. Null
    texts count as empty, null languages and sources as values of their own. An id
    with contradictory labels counts as unlabelled. Without any label all
    documents get one half and are kept.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/quality/{uuid.uuid4().hex}"
    measure(docs, doc_id, text, lang, source).write.parquet(folder)
    measured = spark.read.parquet(folder)
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).cast("long").alias("doc_id"))
             .agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low = high")
             .select("doc_id", F.col("low").cast("int").alias("label")))
    joined = measured.join(known, "doc_id", "left")
    drawn = [joined.where(c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).toArrow() for c, n in (
        ("label is not null", labelled_rows), ("label is null", unlabelled_rows))]
    sample = pa.concat_tables(drawn).combine_chunks()
    page_features = 3 + 32
    model = None
    if drawn[0].num_rows:
        content, page = (_rows(sample[c].combine_chunks(), n)
                         for c, n in (("content", CONTENT_FEATURES), ("page", page_features)))
        model = CoTrained(content, page, sample["label"].fill_null(-1).to_numpy().astype(int))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (np.full(batch.num_rows, 0.5),) * 3
            if model and batch.num_rows:
                found = model.predict(_rows(batch.column(1), CONTENT_FEATURES), _rows(batch.column(2), page_features))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)],
                                             ["doc_id", "quality", "content_quality", "page_quality"])

    return (measured.select("doc_id", "content", "page")
            .mapInArrow(scored, "doc_id long, quality double, content_quality double, page_quality double")
            .withColumn("keep", F.col("quality") >= keep_from))
