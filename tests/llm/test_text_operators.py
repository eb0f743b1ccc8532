"""Text operators against brute-force versions and exact round trips.

All texts, labels and crawl records here are made up for the tests.
"""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegraph.llm import ngram_join, sketches
from pulsegraph.llm.neighbours import NeighbourGraph
from pulsegraph.llm.ngram_join import near_duplicates
from pulsegraph.llm.packing import pack
from pulsegraph.llm.quality import score_quality
from pulsegraph.llm.revisits import canonical_url, resolve_revisits
from pulsegraph.llm.sharding import balance, shard_records
from pulsegraph.llm.tokens import count_tokens
from pulsegraph.llm.toxicity import score_toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(3, 120))) + "." for _ in range(60)]
    out = base + base[:10]
    for text in base[:25]:
        own = text.split()
        own[rng.randrange(len(own))] = "changed"
        out.append(" ".join(own))
    out += [None, "", " \n\t", "one", "One", "don't stop<|endoftext|>  now!", "é  ü 　x ", "w " * 20_000]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 0, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, node string").repartition(3)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets, parent = {}, {i: i for i in texts}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), root(i)) for i in texts}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pairs_that_share_many_columns_leave_tasks_once(spark):
    # 60 nodes share 40 columns; each column has one much larger node of its own.
    rows = [(gram, node, 100) for gram in range(1, 41) for node in range(60)]
    rows += [(gram, 1000 + gram, 5000) for gram in range(1, 41)]
    entries = spark.createDataFrame(rows, "gram long, node long, size long")
    signatures = entries.select("node", F.lit(bytes(128)).alias("signature")).distinct()
    labels = spark.createDataFrame([], "v long, label long")
    got = ngram_join._all_pairs(ngram_join._open_entries(entries, labels), signatures, 85)
    pairs = sorted((min(r), max(r)) for r in got.collect())
    assert pairs == [(a, b) for a in range(60) for b in range(a + 1, 60)]


def test_only_close_pairs_of_long_texts_are_compared_in_full(spark, monkeypatch):
    # Made-up texts: 20 long ones share only a passage, and one of them has a near copy.
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(900)]
    rows = [(i, " ".join(passage + [f"w{rng.randrange(10 ** 6)}" for _ in range(4000)])) for i in range(20)]
    rows.append((20, rows[7][1] + " one more word"))
    compared = []
    linked = ngram_join._linked

    def counted(pairs, *args):
        compared.append(pairs.count())
        return linked(pairs, *args)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 7 if i == 20 else i for i in range(21)}
    assert sum(compared) == 1


def test_large_groups_of_near_copies_are_joined(spark):
    # Made-up texts: every copy has one or two words of its own, 15 others have twenty.
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(700):
        own = list(base)
        for k in range(20 if i >= 685 else 1 + i % 2):
            own[rng.randrange(10, 140)] = f"own{i}x{k}"
        rows.append((i, " ".join(own)))
    got = {r.doc_id: r.component_id
           for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == {i: i if i >= 685 else 0 for i in range(700)}


def test_token_counts_and_packed_ids_match_the_library(docs, texts):
    counter = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, f"{TOKENIZERS}/word_bpe_49k.json").collect()}
    assert got == {i: (len((t or "").encode()), len(counter.encode(t or "", add_special_tokens=False).ids))
                   for i, t in texts.items()}
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack(docs, f"{TOKENIZERS}/byte_bpe_50k.json", window=128).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128


def test_shards_hold_equal_bytes_and_gapless_positions(docs, texts):
    rows = shard_records(docs.where("doc_id != 102"), 4).collect()
    load, places = defaultdict(int), defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        load[r.shard] += r["size"]
        places[r.shard].append(r.position)
    assert max(load.values()) - min(load.values()) < 700
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_few_slots():
    weights = {i: 100 + i % 7 for i in range(1000)}
    old = balance(weights, 10)
    new = balance(weights, 11, old)
    assert sum(old[s] != new[s] for s in weights) < 120
    assert all(new[s] == 10 for s in weights if old[s] != new[s])


def test_sketches_estimate_containment(spark):
    words = [f"w{i}" for i in range(4000)]
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:800]), None)], "a string, b string, c string")
    s = row.select(*(sketches.sketch(c).alias(c) for c in "abc"))
    r = s.select(sketches.containment("b", "a").alias("whole"), sketches.containment("a", "b").alias("part"),
                 F.size("c").alias("none"), (sketches.merge("a", "b") == F.col("a")).alias("union")).first()
    assert r.whole > 0.97 and abs(r.part - 0.2) < 0.06 and r.none == 0


def test_short_passages_are_found_in_long_texts(spark):
    words = [f"w{i}" for i in range(6000)]
    rows = [(i, " ".join(words[i:i + 10])) for i in range(0, 5000, 10)]
    long = spark.createDataFrame([(" ".join(words),)], "text string").select(sketches.sketch("text").alias("long"))
    short = spark.createDataFrame(rows, "id int, text string").select("id", sketches.sketch("text").alias("short"))
    # The sketch of one text is used for 500 rows.
    both = short.crossJoin(long).select(F.size("short").alias("n"), sketches.containment("short", "long").alias("c"),
                                        (sketches.merge("short", "long") == F.col("long")).alias("union"))
    found = both.collect()
    assert all(r.c == 1 and r.union for r in found) and sum(r.n == 0 for r in found) < 20
    few = spark.createDataFrame([("one two",), ("ONE  two",), (" ",)], "t string").select(sketches.sketch("t").alias("s")).collect()
    assert few[0].s == few[1].s and [len(r.s) for r in few] == [1, 1, 0]


def test_search_finds_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    v = rng.standard_normal((600, 16))
    v[300:340] = v[7]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in NeighbourGraph(table).search(table.where("vec_id % 20 = 0"), beam=96).collect():
        got[r.query_id].append((r.rank, r.vec_id))
    hits = 0
    for q in range(0, 600, 20):
        score = np.round(v @ v[q], 9)
        want = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:20]
        hits += len(set(want) & {i for _, i in got[q]})
        assert [n for n, _ in sorted(got[q])] == list(range(1, 21))
    assert len(got) == 30 and hits >= 0.95 * 600


def test_search_follows_every_kept_node(spark):
    v = np.random.default_rng(8).standard_normal((1500, 12))
    v /= np.linalg.norm(v, axis=1)[:, None]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = NeighbourGraph(table, degree=5).search(table.where("vec_id % 50 = 0"), beam=72, expand=6).collect()
    hits = 0
    for q in range(0, 1500, 50):
        near = [i for i in np.argsort(-(v @ v[q])) if i != q][:20]
        hits += len(set(near) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 600


def test_classifiers_on_held_out_labels(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(1200):
        words = ["".join(rng.choices("aeionrst", k=rng.randint(2, 8))) for _ in range(60)]
        bad, toxic = i % 5 == 0, i % 7 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["blargh", "blarghed", "zonkwit"])
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), "en", None if i % 9 else "s"))
        labels.append((i, int(not bad), int(toxic)))
    rows.append((5000, None, None, None))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(labels[:600], "doc_id long, quality int, toxic int")
    keep = {r.doc_id: r.keep for r in score_quality(table, known).collect()}
    toxic = {r.doc_id: r.toxic for r in score_toxicity(table, known).collect()}
    assert len(keep) == len(toxic) == 1201 and not toxic[5000]
    assert np.mean([keep[i] == bool(q) for i, q, _ in labels[600:]]) > 0.98
    assert np.mean([toxic[i] == bool(t) for i, _, t in labels[600:]]) > 0.98
    assert score_quality(table, known.limit(0)).where("not keep").count() == 0
    assert score_toxicity(table, known.limit(0)).where("toxic").count() == 0


def test_toxic_words_of_a_rare_language_count(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        rare, toxic = i % 10 == 0, i % 4 == 0
        words = ["".join(rng.choices("aeionrst", k=6)) for _ in range(20)]
        rows.append((i, " ".join(words + ["zonkwit" if rare else "blargh"] * toxic), "fr" if rare else "en"))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id < 120 or doc_id % 10 > 0")
    got = {r.doc_id: r.toxic for r in score_toxicity(table, known).collect()}
    assert np.mean([got[i] == bool(t) for i, t in labels if i % 10 == 0]) > 0.95


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.A.org:80/x/#top", 10, "response", {"ETag": '"1"', "X": "a"}, "one"),
            (2, "https://a.org/x", 20, "revisit", {"etag": 'W/"1"', "Date": "later", "X": "b"}, None),
            (3, "https://a.org/x", 30, "response", {"ETag": '"2"'}, "two"),
            (4, "https://a.org/x", 200_000, "revisit", {"ETag": '"2"'}, None),
            (5, "https://a.org/x", 40, "revisit", {"ETag": '"1"'}, None),
            (6, "https://a.org/x", 5, "revisit", None, None), (7, None, 50, "revisit", None, None)]
    table = spark.createDataFrame(rows, "record_id long, url string, t long, kind string, headers map<string,string>, "
                                        "body string").withColumn("captured_at", F.timestamp_seconds("t"))
    got = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {i: (r.outcome, r.body) for i, r in got.items()} == {
        2: ("resolved", "one"), 4: ("resolved", "two"), 5: ("changed", None), 6: ("no response", None),
        7: ("no response", None)}
    assert got[2].headers == {"etag": 'W/"1"', "date": "later", "x": "a"}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://WWW.b.org/P?q=1#f"))).first()[0] == "b.org/P?q=1"


def test_revisits_match_a_search_through_all_responses(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):  # made-up captures, half of them of one page, with repeated ids, times and whole rows
        page = "https://a.org/hot" if rng.random() < 0.5 else f"https://a.org/{rng.randrange(20)}"
        version = str(rng.randrange(2))
        headers = rng.choice([{"ETag": version}, {"Last-Modified": version}, {}, None])
        full = rng.random() < 0.4
        rows.append((rng.randrange(400) if not full else 1000 + i, page, rng.randrange(1, 400) * 3600,
                     "response" if full else "revisit", headers, f"body {i}" if full else None))
    rows += [r for r in rows if r[3] == "revisit"][:20]

    def resolve(row):
        earlier = [r for r in rows if r[3] == "response" and r[1] == row[1] and r[2] < row[2]]
        if not earlier:
            return row[0], row[2], "no response", None
        hit = max(earlier, key=lambda r: (r[2], r[0]))
        same = all((hit[4] or {}).get(k) == v for k, v in (row[4] or {}).items())
        return row[0], row[2], "resolved" if same else "changed", hit[5] if same else None

    table = spark.createDataFrame(rows, "record_id long, url string, t long, kind string, headers map<string,string>, "
                                        "body string").withColumn("captured_at", F.timestamp_seconds("t"))
    got = resolve_revisits(table).select("record_id", F.unix_seconds("captured_at"), "outcome", "body").collect()
    assert sorted(map(tuple, got), key=repr) == sorted((resolve(r) for r in rows if r[3] == "revisit"), key=repr)
    assert resolve_revisits(table.limit(0)).count() == 0
