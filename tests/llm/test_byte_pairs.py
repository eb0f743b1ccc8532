"""Byte-pair encoding against the reference library, and round trips. All texts
here are made up for the tests."""

import base64
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from pulsegraph.llm import runs
from pulsegraph.llm.byte_pairs import PieceMemory, decode_ids, encode_texts, vocabulary

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    signs = ["'", "'s", "'re", "'ll", "'l", "'ve", "'d", "''", " ", "  ", "\n", "\r\n", "\t", "　", " ", "\x1c", "\x85", "s",
             "it", "Ünder", "été", "ñ", "中文字", "日本", "12", "½", "٣", ".", "!?", "🙂", "é", "​", "re", "ve", "M", "<|endoftext|>"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(n)]


def encoded(texts: list[str | None]) -> list[list[int]]:
    memory, out = PieceMemory(vocabulary(RANKS)), []
    for block in runs.blocks(pa.array(texts, pa.string()), 100_000):
        counts, ids = memory.encode(block)
        out += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    return out


def test_ids_match_the_library(library):
    texts = odd_texts(20_000)
    assert encoded(texts) == [library.encode_ordinary(t) for t in texts]


def test_every_character_is_split_like_the_library_does(library):
    points = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["a ".join(points[i:i + 64]) + " 1" for i in range(0, len(points), 64)]
    wrong = [i for i, (a, t) in enumerate(zip(encoded(texts), texts)) if a != library.encode_ordinary(t)]
    assert not wrong, [hex(ord(points[i * 64])) for i in wrong]


def test_long_pieces(library):
    rng = random.Random(1)
    texts = ["a" * 3000, "".join(rng.choices("abcdefgh", k=5000)), "ab" * 600, "=" * 2000, " " * 5000 + "x"]
    assert encoded(texts) == [library.encode_ordinary(t) for t in texts]
    words = vocabulary(RANKS)
    for text in texts:
        raw = np.frombuffer(text.encode()[:400], np.uint8)
        _, rows = words.encode_pieces(raw, np.array([0]), np.array([len(raw)]))
        assert rows.tolist() == words.merge_long(words.single[raw].tolist())


def test_round_trip_of_a_table(spark, library):
    texts = [*odd_texts(300), None, "", "same", "same"]
    rows = [(i, t, "kept", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, ids string").repartition(3)
    both = decode_ids(encode_texts(docs, RANKS), RANKS)
    assert both.columns == ["doc_id", "node", "ids", "decoded"]
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in both.collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert sorted(encode_texts(docs, RANKS, decoded="decoded").collect()) == sorted(both.collect())
    assert decode_ids(encode_texts(docs.limit(0), RANKS), RANKS).collect() == []
