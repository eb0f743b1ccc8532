"""Near-duplicate documents by exact Jaccard similarity of word n-grams."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegraph.functions.graph import connected_components
from pulsegraph.functions.state import checkpoint_root
from pulsegraph.llm import runs

# N-grams counted at a time in a task before it reports the repeated ones.
_COUNT_AT_ONCE = 2_000_000
# Rows of two numbers that may be broadcast, about 32 MB.
_SENT_IDS = 1_000_000
# Bits of a set's signature, a power of two.
_BITS = 1024
# Classes of hashes whose n-grams are counted before whole sets are fetched, a power of two.
_CLASSES = 2048
# Nodes of a column that are compared with as many others in one step.
_BLOCK = 256
# Columns in which each node looks for partners at a time.
_TURNS = 6
# Columns before the present one by which a pair is known to have been found.
_EARLIER = 4


def _saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to the run's own folder in shared storage and read back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _set_hash(grams: np.ndarray) -> int:
    """64-bit hash of a set of n-grams, whatever their order."""
    both = np.array([runs.mix(grams).sum(), runs.mix(~grams).sum()], np.uint64)
    return int(runs.shingles(both, 2)[0].astype(np.int64))


def _signature(grams: np.ndarray) -> bytes:
    """One bit for each of ``_BITS`` classes of hashes: whether the set has an odd
    number of them. Two signatures never differ in more bits than the sets
    differ in n-grams."""
    odd = np.bincount((grams & np.uint64(_BITS - 1)).astype(np.int64), minlength=_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _repeated(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams, counts = np.unique(np.concatenate(parts), return_counts=True)
    return grams[counts > 1], counts[counts > 1]


def _describe(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """Two kinds of rows in one pass over the texts. For each document its set's
    ``size``, hash ``node`` (null without words) and ``signature``; for n-grams
    that a task met in several different sets, ``gram`` and how many."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "size", "node", "signature", "gram", "sets"]
        seen: set[int] = set()
        held: list[np.ndarray] = []
        waiting = 0

        def counts() -> pa.RecordBatch:
            grams, sets = _repeated(held)
            held.clear()
            none = pa.nulls(len(grams), pa.int64())
            return pa.RecordBatch.from_arrays(
                [none, none, none, pa.nulls(len(grams), pa.binary()), pa.array(grams.view(np.int64)),
                 pa.array(sets)], names)

        for batch in batches:
            sizes, nodes, signatures = [], [], []
            for grams in runs.word_shingle_sets(batch.column(1), words):
                node = _set_hash(grams) if len(grams) else None
                sizes.append(len(grams))
                nodes.append(node)
                signatures.append(_signature(grams) if len(grams) else None)
                if node is not None and node not in seen:
                    seen.add(node)
                    held.append(grams)
                    waiting += len(grams)
                if waiting > _COUNT_AT_ONCE:
                    waiting = 0
                    yield counts()
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(signatures, pa.binary()), none, none], names)
        yield counts()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        found, "doc_id long, size long, node long, signature binary, gram long, sets long")


def _prefixes(docs: DataFrame, text: str, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """The incidence entries (gram, node, size) that can start a link.

    All sets are sorted alike: by hash, with the ``common`` n-grams (commonest
    last) at the end. Two sets that are ``percent`` alike share an entry
    within the first ``size - ceil(percent * size / 100) + 1`` of each.
    """
    session = docs.sparkSession
    table = session.sparkContext.broadcast(common)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        order = np.argsort(known)
        ascending = known[order]
        seen: set[int] = set()
        for batch in batches:
            keys, nodes, sizes, held = [], [], [], 0
            for grams in runs.word_shingle_sets(batch.column(0), words):
                if not len(grams) or (node := _set_hash(grams)) in seen:
                    continue
                seen.add(node)
                size = len(grams)
                take = size + (-percent * size) // 100 + 1
                if len(ascending):
                    at = np.minimum(np.searchsorted(ascending, grams), len(ascending) - 1)
                    listed = ascending[at] == grams
                    if size - listed.sum() < take:
                        last = np.flatnonzero(listed)
                        last = last[np.argsort(order[at[last]])]
                        grams = np.concatenate((grams[~listed], grams[last]))
                    else:
                        grams = grams[~listed]
                keys.append(grams[:take])
                nodes.append(node)
                sizes.append(size)
                held += take
                if held > 500_000:
                    yield _entries(keys, nodes, sizes)
                    keys, nodes, sizes, held = [], [], [], 0
            yield _entries(keys, nodes, sizes)

    return docs.select(text).mapInArrow(found, "gram long, node long, size long")


def _entries(keys: list[np.ndarray], nodes: list[int], sizes: list[int]) -> pa.RecordBatch:
    each = [len(k) for k in keys]
    grams = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(grams), pa.array(np.repeat(np.array(nodes, np.int64), each)),
         pa.array(np.repeat(np.array(sizes, np.int64), each))], ["gram", "node", "size"])


def _sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """The whole set of each document as a row (node, grams)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets, held = [], [], 0
            for node, grams in zip(batch.column(0).to_pylist(), runs.word_shingle_sets(batch.column(1), words)):
                nodes.append(node)
                sets.append(grams.tobytes())
                held += len(sets[-1])
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())],
                                                     ["node", "grams"])
                    nodes, sets, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())],
                                             ["node", "grams"])

    return docs.select("node", text).mapInArrow(found, "node long, grams binary")


def _class_counts(docs: DataFrame, text: str, words: int) -> DataFrame:
    """How many n-grams each document has in each of ``_CLASSES`` classes of hashes, as
    bytes of at most 255: (node, size, counts)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts = [], []
            for grams in runs.word_shingle_sets(batch.column(1), words):
                each = np.bincount((grams & np.uint64(_CLASSES - 1)).astype(np.int64), minlength=_CLASSES)
                sizes.append(len(grams))
                counts.append(np.minimum(each, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary())],
                                             ["node", "size", "counts"])

    return docs.select("node", text).mapInArrow(found, "node long, size long, counts binary")


def _close_pairs(pairs: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their class counts allow to be linked. The counts never differ
    by more than the sets do. Long texts have n-grams in every class, so their signatures
    say little, but their counts still tell them apart."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([np.abs(np.subtract(*(np.frombuffer(x.as_buffer(), np.uint8).astype(np.int16) for x in both))).sum()
                              for both in zip(batch.column(4), batch.column(5))], np.int64)
            allowed = _allowed(batch.column(2).to_numpy(), batch.column(3).to_numpy(), percent)
            yield batch.select([0, 1]).filter(pa.array(apart <= allowed))

    left, right = (counts.select(F.col("node").alias(node), F.col("size").alias(f"{node}_size"), F.col("counts").alias(f"{node}_counts"))
                   for node in ("a", "b"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "a_size", "b_size", "a_counts", "b_counts")
            .mapInArrow(checked, "a long, b long"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are at least ``percent`` alike."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            one = two = None
            for i, (left, right) in enumerate(zip(batch.column(2), batch.column(3))):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                short, long = (one, two) if len(one) <= len(two) else (two, one)
                at = np.minimum(np.searchsorted(long, short), len(long) - 1)
                shared = int((long[at] == short).sum())
                keep[i] = 100 * shared >= percent * (len(one) + len(two) - shared)
            yield batch.select([0, 1]).filter(pa.array(keep))

    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("right"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(checked, "a long, b long"))


def _texts(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """(node, text) for every node in ``pairs``. Few ids go to the texts; beyond
    ``_SENT_IDS`` both are shuffled."""
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    needed = nodes.join(needed, "node", "left_semi").select("node", F.col("first").alias("doc_id"))
    few = pairs.count() * 2 <= _SENT_IDS
    return docs.join(F.broadcast(needed) if few else needed, "doc_id").select("node", "text")


def _allowed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """In how many n-grams two linked sets of sizes ``a`` and ``b`` may differ;
    below 0 if sizes so different cannot be linked."""
    needed = -(-percent * (a + b) // (100 + percent))
    return np.where(100 * np.minimum(a, b) >= percent * np.maximum(a, b), a + b - 2 * needed, -1)


def _open_entries(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """The entries of columns whose nodes are not all in one component yet, with
    each node's ``label`` and each column's commonest label ``main``, whose nodes
    fill ``main_blocks`` blocks and all others ``other_blocks``."""
    entries = (entries.select("gram", "node", "size").join(labels.withColumnRenamed("v", "node"), "node", "left")
               .withColumn("label", F.coalesce("label", "node")).repartition("gram"))
    same_nodes = [F.bit_xor(F.xxhash64("node")).alias("one_hash"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("other_hash")]
    columns = (entries.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("n"), *same_nodes)
               .groupBy("gram").agg(F.sum("n").alias("nodes"), F.max(F.struct("n", "label")).alias("most"),
                                    F.bit_xor("one_hash").alias("one_hash"), F.bit_xor("other_hash").alias("other_hash"))
               .where(F.col("nodes") > F.col("most.n")))
    # Columns with the same nodes would give the same pairs; one of them is enough.
    columns = (columns.groupBy("nodes", "one_hash", "other_hash").agg(F.min(F.struct("gram", "most")).alias("x"))
               .select("x.gram", F.col("x.most.label").alias("main"),
                       F.ceil(F.col("x.most.n") / _BLOCK).cast("long").alias("main_blocks"),
                       F.ceil((F.col("nodes") - F.col("x.most.n")) / _BLOCK).cast("long").alias("other_blocks")))
    return entries.join(columns, "gram")


def _likely_pairs(entries: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """For each node a few partners (a, b) that its size and signature allow.

    Each node goes once to one of its columns in each of ``_TURNS`` turns: the one
    that a random order of all columns puts first, so that nodes with much the same
    columns meet. There it is compared with the nodes next to it, in blocks of
    ``_BLOCK``. The cost is linear in the nodes, however large a group is.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn, gram = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.flatnonzero((turn[1:] != turn[:-1]) | (gram[1:] != gram[:-1])) + 1
            first = np.zeros(len(gram), np.int64)
            first[new] = new
            place = np.arange(len(gram)) - np.maximum.accumulate(first)
            group = np.cumsum(place % _BLOCK == 0)
            node, size, bits = batch.column(2).to_numpy(), batch.column(3).to_numpy(), _bits(batch.column(4))
            yield _distinct(_two_partners(node, bits, *_alike(group, size, node, bits, percent)))

    chosen = F.array(*(F.struct(F.lit(t).alias("turn"), F.min(F.struct(F.xxhash64("gram", F.lit(t)).alias("place"), "gram"))
                                .alias("at")) for t in range(_TURNS)))
    dealt = (entries.groupBy("node", "size").agg(chosen.alias("chosen")).join(signatures, "node")
             .select("node", "size", "signature", F.explode("chosen").alias("x"))
             .select("x.turn", "x.at.gram", "node", "size", "signature"))
    order = ["turn", "gram", F.xxhash64("node", "turn")]
    return (dealt.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compared, "a long, b long"))


def _all_pairs(entries: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of nodes with different labels that share a column and whose
    sizes and signatures allow a link.

    The nodes of a column are dealt to blocks of about ``_BLOCK``, and every two
    blocks are compared on their own, wherever Spark puts them; so no task holds a
    whole column. Nodes with the column's main label have their own blocks, which
    are only compared with those of the other nodes. Each node carries the
    ``_EARLIER`` columns before this one: a pair that shares one of them was found there.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if waiting is not None:
                rows = pa.concat_tables([waiting, rows])
            keys = np.column_stack([rows.column(i).to_numpy() for i in range(3)])
            new = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            end = int(new[-1]) if len(new) else 0
            waiting = rows.slice(end).combine_chunks()
            if end:
                yield _distinct(in_blocks(rows.slice(0, end)))
        if waiting is not None:
            yield _distinct(in_blocks(waiting))

    def in_blocks(rows: pa.Table) -> np.ndarray:
        gram, low, high, own, node, size, label = (rows.column(i).to_numpy() for i in range(7))
        group = np.cumsum(np.concatenate(([True], (gram[1:] != gram[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))))
        p, q = _alike(group, size, label, _bits(rows.column(7)), percent, own, low == high)
        known = np.zeros(len(p), bool)
        before = [rows.column(8 + i).fill_null(0).to_numpy() for i in range(_EARLIER)]
        for one in before:
            for two in before:
                known |= (one[p] == two[q]) & (one[p] != 0)
        return np.stack((node[p[~known]], node[q[~known]]))

    by_node = Window.partitionBy("node").orderBy("gram")
    earlier = [F.lag("gram", i + 1).over(by_node).alias(f"before_{i}") for i in range(_EARLIER)]
    own, other, main = F.col("own"), F.col("other"), F.col("label") == F.col("main")
    dealt = (entries.select("*", *earlier).join(signatures, "node")
             .withColumn("own", F.when(main, -1 - F.pmod(F.xxhash64("node"), "main_blocks"))
                         .otherwise(F.pmod(F.xxhash64("node"), "other_blocks")))
             .withColumn("other", F.explode(F.sequence(F.when(main, F.lit(0).cast("long")).otherwise(-F.col("main_blocks")),
                                                       F.col("other_blocks") - 1)))
             .select("gram", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
                     "own", "node", "size", "label", "signature", *(f"before_{i}" for i in range(_EARLIER))))
    return (dealt.repartition("gram", "low", "high").sortWithinPartitions("gram", "low", "high")
            .mapInArrow(compared, "a long, b long"))


def _bits(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint64).reshape(-1, _BITS // 64)


def _distinct(pairs: np.ndarray) -> pa.RecordBatch:
    both = np.sort(pairs, axis=0)
    a, b = np.unique(both, axis=1) if both.size else both
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _alike(group: np.ndarray, size: np.ndarray, label: np.ndarray, bits: np.ndarray, percent: int,
           own: np.ndarray | None = None, single: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of two rows of one group that have different labels and that sizes
    and signatures allow to be linked. With ``own``, only rows of different blocks,
    except in groups of a ``single`` block. Each row is compared with the next one,
    then with the one after it, and so on, for all rows at once."""
    ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    left, step = np.arange(len(group)), 0
    while len(left):
        step += 1
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        use = label[left] != label[left + step]
        if own is not None:
            use &= (own[left] != own[left + step]) | single[left]
        p = left[use]
        slack = _allowed(size[p], size[p + step], percent)
        p, slack = p[slack >= 0], slack[slack >= 0]
        p = p[np.bitwise_count(bits[p] ^ bits[p + step]).sum(axis=1, dtype=np.int64) <= slack]
        ones.append(p)
        others.append(p + step)
    return np.concatenate(ones), np.concatenate(others)


def _two_partners(node: np.ndarray, bits: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Of the pairs of rows (p, q), two for each row: that with the closest
    signature, which is the likeliest link, and that whose partner comes first in a
    random order, so that most rows of a group choose the same one."""
    one, two = np.concatenate((p, q)), np.concatenate((q, p))
    found = [np.zeros((2, 0), np.int64)]
    for key in (np.bitwise_count(bits[one] ^ bits[two]).sum(axis=1, dtype=np.int64), runs.mix(node[two].view(np.uint64))):
        order = np.lexsort((key, one))
        order = order[np.flatnonzero(np.diff(one[order], prepend=-1))]
        found.append(np.stack((node[one[order]], node[two[order]])))
    return np.concatenate(found, axis=1)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text", common_grams: int = 200_000) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least
    ``percent`` per cent between their sets of ``words``-word shingles.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``,
    the smallest id reachable by links, the document's own included. A text
    with fewer words is one shingle; a null or empty text has none and is
    linked with nothing. Every link counts; none is estimated.

    Documents with equal sets become one node. The overlap of nodes is the
    product of the node-by-n-gram incidence matrix with its transpose, of
    which only blocks that can lead to a link are formed:

    1. Each node keeps the few rarest entries one of which any partner must
       share. The ``common_grams`` commonest n-grams are broadcast to put them
       last; that number only decides the order, never the result.
    2. Nodes with much the same entries meet in blocks, and each is compared in
       full with a few partners there. That joins most copies of a text at a cost
       that is linear in their number.
    3. Columns whose nodes are all in one component are done. In the others, all
       pairs of nodes of different components are compared, block by block: pairs
       below the bounds that follow from their sizes are discarded there.

    Whole sets are only fetched for pairs that are still close when their n-grams
    are counted by classes.
    """
    folder = f"{checkpoint_root(docs.sparkSession)}/near_duplicates/{uuid.uuid4().hex}"
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    about = _saved(_describe(docs, "doc_id", "text", words), folder, "about")
    common = (about.where("gram is not null").groupBy("gram").agg(F.sum("sets").alias("n"))
              .orderBy(F.desc("n"), "gram").limit(common_grams).select("gram").toPandas()["gram"])
    common = common.to_numpy(np.int64).view(np.uint64)[::-1].copy()
    described = about.where("doc_id is not null").select("doc_id", "size", "node")
    nodes = _saved(about.where("node is not null").groupBy("node")
                   .agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature")), folder, "nodes")
    signatures = nodes.select("node", "signature")

    entries = _saved(_prefixes(docs, "text", words, percent, common), folder, "entries").repartition("gram")
    columns = (entries.groupBy("gram").agg(F.min("node").alias("head"), F.max("node").alias("tail"))
               .where("head < tail").select("gram"))
    entries = _saved(entries.join(columns, "gram").distinct(), folder, "shared_entries")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = _saved(pairs.distinct(), folder, f"{name}_pairs")
        counts = _saved(_class_counts(_texts(docs, nodes, pairs), "text", words), folder, f"{name}_counts")
        pairs = _saved(_close_pairs(pairs, counts, percent), folder, f"{name}_close_pairs")
        return _saved(_linked(pairs, _sets(_texts(docs, nodes, pairs), "text", words), percent), folder, f"{name}_links")

    labels = connected_components(linked(_likely_pairs(entries, signatures, percent), "likely"), "near_duplicates")
    open_entries = _saved(_open_entries(entries, labels), folder, "open_entries")
    more = linked(_all_pairs(open_entries, signatures, percent), "other")
    if not more.isEmpty():
        # The components found before are stars already.
        stars = labels.select(F.col("v").alias("a"), F.col("label").alias("b"))
        labels = connected_components(more.unionByName(stars), "near_duplicates")

    grouped = (nodes.join(labels.withColumnRenamed("v", "node"), "node", "left")
               .select("node", "first", F.coalesce("label", "node").alias("label")))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    member = _saved(grouped.join(smallest, "label").select("node", "component_id"), folder, "members")
    return (described.join(member, "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))
