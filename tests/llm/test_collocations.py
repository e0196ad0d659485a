"""Phrase mining against counting every n-gram in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm.collocations import MisraGries, collocations


def counted(rows: list[tuple[str | None, str | None]], threshold: int, top: int) -> list[tuple]:
    """The definition of the result, with every n-gram in one table."""
    grams: dict[str, Counter] = {}
    words: Counter = Counter()
    for lang, text in rows:
        found = grams.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^ \t]+", piece)
            words["und" if lang is None else lang] += len(own)
            for n in range(1, 6):
                found.update(tuple(own[i:i + n]) for i in range(len(own) - n + 1))
    out = []
    for lang, found in grams.items():
        often = {p: a for p, a in found.items() if a >= threshold and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= often[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_equal_counting_every_ngram(spark):
    draw = random.Random(3)
    names = ["new", "york", "City", "the", "of", "é", "a\x00b", "a"]
    texts = [" ".join(draw.choices(names, k=40)).replace("of of", "of,\tof").replace("the a", "the\n a") for _ in range(60)]
    rows = [(draw.choice(["en", "fr", None, "und"]), t) for t in texts]
    rows += [("en", None), (None, ""), ("en", " \t "), ("en", "New York " * 3000), ("en", "x" * 9000 + " york"), *[("fr", "same line again")] * 20]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, phrase string").repartition(5)
    assert sorted(map(tuple, collocations(docs, 5, 40).collect())) == counted(rows, 5, 40)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("pieces", [1, 7, 200])
def test_summaries_keep_every_frequent_key(pieces):
    keys = np.random.default_rng(1).zipf(1.2, 60_000).clip(max=1 << 31).astype(np.uint32)
    threshold = 50
    summary = MisraGries(len(keys) // threshold + 1)
    for part in np.array_split(keys, pieces):
        summary.add(*np.unique(part, return_counts=True))
    summary.merge()
    true = Counter(keys.tolist())
    left = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(left) <= summary.capacity and summary.lost < threshold
    assert all(k in left for k, n in true.items() if n >= threshold)
    assert all(true[k] - summary.lost <= n <= true[k] for k, n in left.items())
