"""The n-gram model against a plain recursive version, and its verdicts on made-up text."""

from __future__ import annotations

from collections import defaultdict
from math import log

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import perplexity

WORDS = "the rain in spain stays mainly on a plain while seven swans swim over silver lakes".split()


def sentence(rng, n=60):
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


def slow_model(texts: list[str]):
    """Interpolated modified Kneser-Ney as nested dictionaries of character runs."""
    counts = {n: defaultdict(int) for n in range(1, 6)}
    for t in texts:
        padded = "\0" * 4 + t
        for i in range(4, len(padded)):
            counts[5][padded[i - 4:i + 1]] += 1
    for n in (4, 3, 2, 1):
        for gram in counts[n + 1]:
            counts[n][gram[1:]] += 1
    discounts = {}
    for n, grams in counts.items():
        seen = [sum(c == i for c in grams.values()) for i in range(5)]
        if all(seen[1:]):
            y = seen[1] / (seen[1] + 2 * seen[2])
            discounts[n] = [min(max(i - (i + 1) * y * seen[i + 1] / seen[i], 0.01), i - 0.01) for i in (1, 2, 3)]
        else:
            discounts[n] = [0.5, 1.0, 1.5]

    def chance(gram: str) -> float:
        if not gram:
            return 1 / 4096
        n, context = len(gram), gram[:-1]
        after = {g: c for g, c in counts[n].items() if g[:-1] == context}
        if not after:
            return chance(gram[1:])
        off = {g: discounts[n][min(c, 3) - 1] for g, c in after.items()}
        own = after[gram] - off[gram] if gram in after else 0
        return own / sum(after.values()) + sum(off.values()) / sum(after.values()) * chance(gram[1:])

    return lambda t: sum(log(chance(("\0" * 4 + t)[i:i + 5])) for i in range(len(t)))


def test_log_likelihoods_match_a_plain_version(spark):
    rng = np.random.default_rng(1)
    texts = [sentence(rng, 20) for _ in range(6)] + ["Été, 日本"]
    trained = spark.createDataFrame([(t,) for t in texts], "text string").select(F.col("text").cast("binary"))
    model = perplexity.train(trained)
    slow = slow_model(texts)
    rows = [(1, texts[0]), (2, "the qqq swans!"), (3, "Zzz 日 é"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for size in (2_000_000, 200):  # one shard, and several
        got = {r.doc_id: (r.value, r.chars) for r in perplexity.log_likelihoods(docs, model, "doc_id", "text", size).collect()}
        for i, t in rows:
            assert got[i][1] == len(t or "")
            assert abs(got[i][0] - slow(t or "")) < 1e-6


def test_noise_goes_and_clean_text_stays(spark):
    rng = np.random.default_rng(2)
    good = [(i, sentence(rng, 5 + i % 90), "en" if i % 10 else None, "s") for i in range(400)]
    noise = [(1000 + i, "".join(rng.choice(list("#$%&*XQZ|~ "), 300)), "en", "s") for i in range(30)]
    odd = [(2000, None, "en", "s"), (2001, "", None, "s"), (2002, "the", "xx", None), (5, good[5][1], "en", "s")]
    docs = spark.createDataFrame(good + noise + odd, "doc_id bigint, text string, lang string, limit string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 400, 2)] * 2 + [(None,)], "doc_id bigint")
    kept = perplexity.drop_low_quality(docs, trusted)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted([g[0] for g in good] + [2000, 2001, 2002, 5])


def test_languages_with_few_trusted_texts_stay(spark):
    rng = np.random.default_rng(3)
    other = "który żółw gęś łódź się już będzie książka ćma dźwięk".split()
    known = [(i, sentence(rng), "en") for i in range(200)]
    noise = [(500 + i, "".join(rng.choice(list("#$%&*XQZ|~ "), 300)), "en") for i in range(10)]
    clean = [(1000 + i, " ".join(rng.choice(other, 60)), "pl") for i in range(40)]
    docs = spark.createDataFrame(known + noise + clean, "doc_id bigint, text string, lang string")
    held = [r.doc_id for r in docs.where("lang = 'pl' AND pmod(xxhash64(doc_id), 5) = 0").collect()]
    for few in ([], held[:1]):  # none trusted, and one that only serves the limit
        trusted = spark.createDataFrame([(i,) for i in [*range(200), *few]], "doc_id bigint")
        got = perplexity.classify_quality(docs, trusted).collect()
        assert {r.doc_id for r in got if not r.kept} == {i for i, _, _ in noise}
        assert all((r.limit is None) == (r.lang == "pl") for r in got)


def test_without_trusted_texts_all_stay(spark):
    docs = spark.createDataFrame([(1, "abc", "en"), (2, None, None)], "doc_id bigint, text string, lang string")
    none = spark.createDataFrame([], "doc_id bigint")
    assert perplexity.classify_quality(docs, none).where("kept").count() == 2
    assert perplexity.classify_quality(docs.limit(0), none).count() == 0
