"""Packed pieces against the documents' own token ids."""

from __future__ import annotations

import os
import time
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import packing, tokens
from ledgerlens.llm.tokens import WordTokenizer, word_tokenizer_path

TEXTS = [
    None, "", " \n", "It's one o'clock, isn't it?", "Größe ẞ Σας é ́x", "a\x01b \x01 c\x1cd\x85e f", "x<|endoftext|>y <|startoftext|>",
    "123,456.78 ###%%% 日本語 🙂🙂", *[" ".join(f"w{i * j % 977}" for i in range(j * 131)) for j in range(1, 60)], "long " * 30_000,
]


@pytest.fixture(scope="module")
def true_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_word_by_word_ids(true_ids):
    tokenizer = WordTokenizer(word_tokenizer_path(), cache_words=500)
    for _ in range(2):
        for text, ids in zip(TEXTS, true_ids):
            assert np.frombuffer(tokenizer.ids((text or "").encode()), "<u4").tolist() == ids


def test_words_of_many_texts_are_looked_up_together(true_ids):
    tokenizer = WordTokenizer(word_tokenizer_path(), cache_words=500, slice_bytes=2000)
    texts = pa.array([(t or "").encode() for t in TEXTS], pa.binary())
    for start in (0, 3):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts[start:])] == true_ids[start:]

    learnt = []
    tokenizer = WordTokenizer(word_tokenizer_path())
    learn = tokenizer._learn
    tokenizer._learn = lambda words: learnt.append(sorted(words)) or learn(words)
    list(tokenizer.encode(pa.array([b"Some words", b"words, some", b"WORDS..."], pa.binary())))
    assert learnt == [[b"", b",", b"...", b"some", b"words"]]


def test_unused_tokenizer_is_freed(monkeypatch):
    monkeypatch.setattr(tokens, "UNUSED_SECONDS", 0.5)
    used = weakref.ref(tokens.load_tokenizer(word_tokenizer_path()))
    assert used() is tokens.load_tokenizer(word_tokenizer_path())
    for _ in range(10):
        tokens.load_tokenizer(word_tokenizer_path()).ids(b"in use")
        time.sleep(0.1)
    assert used() is not None
    end = time.monotonic() + 20
    while used() is not None and time.monotonic() < end:
        time.sleep(0.1)
    assert used() is None


def test_pieces_cover_all_documents(spark, true_ids):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("offset", F.lit("clashing name"))
    got = packing.pack_documents(docs, word_tokenizer_path(), group_tokens=100_000, group_rows=20).toPandas()
    assert len(got[got.doc_id.isna()]) == 1
    for i, ids in enumerate(true_ids):
        data = np.array([*ids, 2], "<u4").tobytes()
        pieces = got[got.doc_id == i].sort_values("start")
        assert set(pieces.doc_tokens) == {len(ids) + 1}
        if i != 3:  # the repeated row
            assert pieces.start.tolist() == np.cumsum([0, *pieces.length])[:-1].tolist()
        assert pieces.length.sum() == (len(ids) + 1) * (2 if i == 3 else 1)
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(data[4 * p.start:4 * (p.start + p.length)])
    sizes = []
    for _, pieces in got.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert pieces.offset.tolist() == np.cumsum([0, *pieces.length])[:-1].tolist()
        sizes.append(pieces.length.sum())
    assert max(sizes) <= 4096 and np.mean(sizes) > 0.93 * 4096


def test_all_three_limits_hold():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 3000, 400)
    losses = (sizes * rng.random(400)).astype(int)
    placed = packing.pack(sizes, losses, (4096, 5, 1500))
    used = {}
    for item, start, length, sequence, offset in placed:
        tokens, segments, _ = used.get(sequence, (0, 0, 0))
        assert offset == tokens
        used[sequence] = (tokens + length, segments + 1, 0)
    assert all(t <= 4096 and s <= 5 for t, s, _ in used.values())
    whole = {p[0] for p in placed if p[2] == sizes[p[0]]}
    bearing = {}
    for item, _, _, sequence, _ in placed:
        if item in whole:
            bearing[sequence] = bearing.get(sequence, 0) + losses[item]
    assert max(bearing.values()) <= 1500
    assert sum(p[2] for p in placed) == sizes.sum()


def test_instruction_data(spark):
    docs = spark.createDataFrame([(i, "word " * (50 + i % 300), i % 50) for i in range(500)], "doc_id bigint, text string, answer bigint")
    got = packing.pack_documents(docs, word_tokenizer_path(), segments=8, loss=200, loss_column="answer")
    per = got.join(docs.select("doc_id", "answer"), "doc_id").groupBy("sequence_id")
    most = per.agg(F.count("*").alias("n"), F.sum("answer").alias("loss")).agg(F.max("n"), F.max("loss")).first()
    assert most[0] <= 8 and most[1] <= 200


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(docs, word_tokenizer_path()).count() == 0
