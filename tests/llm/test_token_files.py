"""Round trips of the range coder and of whole tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import range_coder, token_files
from ledgerlens.llm.tokens import WordTokenizer, word_tokenizer_path


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for ids in (rng.integers(0, 65536, (5, 300)), np.zeros((3, 700), int), np.full((2, 40), 65535), rng.zipf(1.3, (40, 900)) % 65536, np.array([[7]])):
        assert (range_coder.decode(range_coder.encode(ids), ids.shape[1]) == ids).all()
    assert sum(map(len, range_coder.encode(np.tile(np.arange(50), (4, 40))))) < 4000


def test_rows_learn_from_each_other():
    row = np.random.default_rng(1).permutation(65536)[:256]
    ids = np.stack([np.roll(row, i) for i in range(256)])
    coded = range_coder.encode(ids)
    assert (range_coder.decode(coded, 256) == ids).all()
    assert sum(map(len, coded)) < 40_000  # over two bytes an id, if each row had to learn its ids alone


def test_files_read_back(spark, tmp_path):
    texts = [None, "", "a b", *[" ".join(f"w{i * j % 97}" for i in range(j * 37)) for j in range(40)], "many words " * 20_000]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("part", F.lit("clashing name"))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, word_tokenizer_path())
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_index(spark, path).collect()}
    tokenizer, start = WordTokenizer(word_tokenizer_path()), 0
    for key, text in sorted(rows):
        ids = tokenizer.ids((text or "").encode()) + (1).to_bytes(4, "little")
        assert got.pop(key) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert not got

    damaged = str(tmp_path / "damaged")
    spark.read.parquet(path).withColumn("crc32", F.col("crc32") + 1).write.parquet(damaged)
    with pytest.raises(Exception, match="is damaged"):
        token_files.read_token_index(spark, damaged).count()


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(docs, str(tmp_path / "none"), word_tokenizer_path())
    assert token_files.read_token_index(spark, str(tmp_path / "none")).count() == 0
