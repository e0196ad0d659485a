"""Exact and near duplicates against SQL and brute-force versions."""

from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest
import xxhash

from ledgerlens.llm import exact_dedup, simhash
from ledgerlens.llm.components import smallest_reachable
from ledgerlens.llm.reference_sql import EXACT_DUPLICATES_SQL

LONG = "".join(chr(97 + (i * i + i // 7) % 23) for i in range(40_000))
ROWS = [
    (1, "one two three four", "x"), (2, "one  two\tthree four ", "x"), (3, None, None), (4, "", "x"), (5, " \n", None),
    (6, LONG, "x"), (7, LONG[:20_000] + " " + LONG[20_000:], "y"), (8, LONG[:-1] + "!", "y"), (9, "one two three four", "y"),
    (9, "one two three four", "y"), (10, "One two three four", "z"), (11, "aa" * 3000, "z"), (12, "aa" * 3000, "z"),
]
SCHEMA = "doc_id bigint, text string, keep_id string"  # the last name clashes with a result column


def test_equal_texts(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = exact_dedup.duplicate_groups(docs).toPandas()
    bare = {i: "".join((t or "").split(" ")).translate({9: None, 10: None}) for i, t, _ in ROWS}
    assert len(found) == len(ROWS)
    for r in found.itertuples():
        same = [(-len(t or ""), i) for i, t, _ in ROWS if bare[i] == bare[r.doc_id]]
        assert (r.keep_id, r.group_size) == (min(same)[1], len(same))
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(bare[r.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equal_texts_match_sql(spark, folder):
    from tests.conftest import data_root

    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS FROM '{data_root()}/{folder}/documents.parquet'")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    want = sorted(db.execute(f"SELECT {', '.join(columns)} FROM ({EXACT_DUPLICATES_SQL})").fetchall())
    got = exact_dedup.exact_duplicates(spark, f"{data_root()}/{folder}").select(*columns).collect()
    assert sorted(tuple(r) for r in got) == want


def test_one_copy_stays_with_its_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = exact_dedup.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 7, 8, 10, 11]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for run in (exact_dedup.duplicate_groups, exact_dedup.keep_first_copies, simhash.near_duplicate_groups, simhash.keep_one_of_each_group):
        assert run(docs).count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_brute_force(spark):
    """Long texts that differ in one word, in chains, beside unrelated and odd ones."""
    rng = np.random.default_rng(5)
    rows = [(i, t) for i, t, _ in ROWS if i != 9]
    for g in range(12):
        words = [f"w{n}" for n in rng.integers(0, 5000, 900)]
        for k in range(8):
            words = [*words]
            words[int(rng.integers(0, 900))] = f"x{k}"
            rows.append((100 + 10 * g + k, " ".join(words)))
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).toPandas()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    assert dict(zip(found.doc_id, found.fingerprint)) == {i: f"{p:016x}" for i, p in prints.items()}
    want = slow_components(prints)
    assert dict(zip(found.doc_id, found.component_id)) == want
    assert len(set(want.values())) < len(want) - 20  # near copies were found


def test_links_reach_all_fingerprints_within_two_bits(spark):
    rng = np.random.default_rng(7)
    centres = [int(x) for x in rng.integers(0, 1 << 62, 5)] + [0, (1 << 64) - 1]
    prints = {c ^ (1 << a) ^ (1 << b) for c in centres for a in range(0, 64, 7) for b in range(0, 64, 9)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.links_within_two_bits(spark.createDataFrame([(s,) for s in signed], "fingerprint bigint"))
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 2 for r in links.collect())
    roots = {r.node: r.root for r in smallest_reachable(links).collect()}
    want = slow_components(dict(signed.items()))
    assert {s: roots.get(s, s) for s in signed} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.range(500, 501).selectExpr("id AS a", "id AS b"))
    assert {(r.node, r.root) for r in smallest_reachable(links).collect()} == {(i, 0) for i in range(1, 301)}
