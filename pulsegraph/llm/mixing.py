"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions.state import checkpoint_root

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Words to take from each source, for rows (source, source_size).

    Sources, in code point order with null last, weigh ``weights`` in turn and
    share as many words as there are. A source gives at most ``most`` times
    its size; what is above that is shared among the others by weight. The
    table has one row a source. ``target`` is the share; ``horizon`` the
    virtual time at which the budget is spent.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))]
    # In order of the time at which a source runs dry, try as the end the time at
    # which the words left suffice for this source and all after it.
    dry = Window.orderBy("dry_at", F.col("source").asc_nulls_last())
    before, after = dry.rowsBetween(Window.unboundedPreceding, -1), dry.rowsBetween(0, Window.unboundedFollowing)
    s = (sizes.withColumn("weight", turn.cast("double"))
         .withColumn("cap", F.col("source_size") * float(most))
         .withColumn("dry_at", F.col("cap") / F.col("weight"))
         .withColumn("budget", F.sum("source_size").over(everything)))
    end = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    s = s.withColumn("end", end)
    first = F.min(F.when(F.col("end") <= F.col("dry_at"), F.struct(F.col("place"), F.col("end")))).over(everything)
    s = s.withColumn("place", F.row_number().over(dry)).withColumn("horizon", first["end"])
    return s.select("source", "source_size", "weight", "horizon",
                    F.least("cap", F.col("weight") * F.col("horizon")).alias("target"))


def fair_mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
             weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 7, buckets: int = 1024) -> DataFrame:
    """How many words of each document a mix with the given source weights takes.

    The documents of a source queue in an order shuffled by ``seed``, up to
    ``most`` times over. The virtual finish time of each copy is the number of words
    queued in its source up to its end, divided by the source's weight.
    Serving all sources by finish time gives each its weighted share at any
    moment. The queue is cut at the time by which it has served as many words as
    the input holds; copies being served then are taken in part.

    Returns a row per input row, in the order of service: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``taken`` (words, repeats
    counted), ``copies`` (``taken`` in whole documents, rounded; at least 1 for
    a document without words) and ``virtual_finish`` of its first copy. A null
    source is a source like any other; rows that share an id are queued each for
    itself. Words queued before a document are summed in two steps, over
    ``buckets`` parts of each source and then within a part, so a large
    source is spread over many tasks.
    """
    folder = f"{checkpoint_root(docs.sparkSession)}/fair_mix/{uuid.uuid4().hex}"
    docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")) \
        .withColumn("turn", F.xxhash64(F.col("doc_id"), F.lit(seed))) \
        .withColumn("bucket", F.pmod("turn", F.lit(buckets))).write.parquet(folder)
    sized = docs.sparkSession.read.parquet(folder)
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("queued", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, most)
    parts = (parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
             .select("p.source", "bucket", "queued", "source_size", "weight", "target", "horizon"))
    own = (Window.partitionBy("s.source", "s.bucket").orderBy("turn", "doc_id", "size")
           .rowsBetween(Window.unboundedPreceding, 0))
    queue = (sized.alias("s").withColumn("within", F.sum("size").over(own))
             .join(parts.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))
                   & (F.col("s.bucket") == F.col("p.bucket")))
             .withColumn("start", F.col("queued") + F.col("within") - F.col("size")))
    # A copy is served in the time before its finish; what is served by the end of the budget is taken.
    finish = F.transform(F.sequence(F.lit(0), F.lit(most - 1)),
                         lambda n: (F.col("start") + F.col("size") + n * F.col("source_size")) / F.col("weight"))
    served = F.transform("finish", lambda f: F.greatest(F.lit(0), F.least(
        "size", F.round(F.col("size") - F.col("weight") * (f - F.col("horizon"))).cast("long"))))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")).cast("int"))
    return (queue.withColumn("finish", finish)
            .withColumn("taken", F.aggregate(served, F.lit(0).cast("long"), lambda a, b: a + b))
            .select("doc_id", "s.source", "size", "source_size", "target", "taken", copies.alias("copies"),
                    F.col("finish")[0].alias("virtual_finish"))
            .orderBy("virtual_finish", "doc_id"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                    **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``fair_mix`` takes it. Rows that
    share an id are taken alike."""
    taken = (fair_mix(docs, doc_id, source, text, **options).groupBy("doc_id")
             .agg(F.max("copies").alias("_copies")).where("_copies > 0").withColumnRenamed("doc_id", "_id"))
    return (docs.join(taken, docs[doc_id].eqNullSafe(F.col("_id")))
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))
