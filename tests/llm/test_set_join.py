"""The set similarity join against comparing all pairs of documents."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.set_join import _merged, _with_partners, document_sets, similar_documents


def components(rows: list[tuple[int, str | None]]) -> list[tuple]:
    sets = {}
    for key, text in rows:
        words = re.findall("[^ \x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return sorted((k, len(s), root[k], root[k] == k) for k, s in sets.items())


def changed(draw: random.Random, words: list[str], share: float) -> str:
    return " ".join(w if draw.random() > share else f"w{draw.randrange(10**6)}" for w in words)


@pytest.mark.parametrize("copies", [30, 500])
def test_components_equal_comparing_all_pairs(spark, copies):
    """The larger group of copies has more sets than a node may compare at once, and some lie outside of its component."""
    draw = random.Random(copies)
    texts = []
    for size, count in ((60, copies), (300, 8), (12, 8), (5, 8)):
        words = [f"v{draw.randrange(5000)}" for _ in range(size)]
        texts += [changed(draw, words, draw.choice([0, 0.02, 0.05, 0.08])) for _ in range(count)]
    texts += [" ".join(f"v{draw.randrange(5000)}" for _ in range(40)) for _ in range(100)]
    texts += [None, "", " \t\n", "word", "WORD ", "word word", "word word word", "É word", "é word", "a " * 50_000, " ".join(map(str, range(30_000)))]
    rows = list(enumerate(texts, 10))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, set int").repartition(4)
    assert sorted(map(tuple, similar_documents(docs).collect())) == components(rows)


def test_copies_among_many_texts_of_one_form(spark):
    """The texts share most of their words, too few to be linked, so no group holds much of a node."""
    draw = random.Random(1)
    form = " ".join(f"f{i}" for i in range(85))
    own = [[f"v{draw.randrange(10**6)}" for _ in range(16)] for _ in range(900)]
    texts = [f"{form} {' '.join(words)}" for words in own + [[*words[:-1], "end"] for words in own[:200]]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert sorted(map(tuple, similar_documents(docs).collect())) == components(rows)


def test_nodes_that_repeat_are_compared_once(spark):
    leaves = spark.createDataFrame([(leaf, s, 40) for leaf in (1, 2) for s in range(40)], "leaf bigint, set bigint, size bigint")
    groups = spark.createDataFrame([(s, 0) for s in range(1, 30)], "node bigint, root bigint")
    assert _merged(leaves, groups).count() == 40


def test_sets_that_nothing_can_be_linked_to_are_not_compared(spark):
    """The third text has less than half of its word pairs in common with the others."""
    words = [f"w{i}" for i in range(21)]
    texts = [words, [*words[:-1], "end"], [*words[:10], *[f"own{i}" for i in range(11)]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    sets = document_sets(docs, "doc_id", "text").withColumnRenamed("doc_id", "first")
    left = _with_partners(sets.select(F.lit(1).alias("leaf"), "set"), sets, docs, 80, "doc_id", "text")
    assert sorted(map(tuple, left.join(sets, "set").select("first", "size").collect())) == [(0, 2), (1, 2)]


def test_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "one two three"), (5, "one two three"), (5, "other text here"), (9, "Other text here")], "doc_id bigint, text string")
    assert sorted(r["component_id"] for r in similar_documents(docs).collect()) == [5, 5, 5, 5]
    assert similar_documents(docs.limit(0)).count() == 0
