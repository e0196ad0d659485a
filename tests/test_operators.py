"""Operators on small hand-made tables: fan-out, growth, ranking, row ids, quality."""

from __future__ import annotations

import itertools
import math
import random

import pytest
import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators.growth import calendar_growth, previous_row_growth
from ledgerlens.operators.joins import pair_join, paired_sums
from ledgerlens.operators.quality import (
    approx_quantiles,
    count_outside,
    duplicate_count,
    exact_quantiles,
    iqr_fences,
)
from ledgerlens.operators.ranking import top_k, top_n_per_group
from ledgerlens.operators.row_ids import with_row_ids
from ledgerlens.operators.versions import latest_versions

KEYS = ["s", "y", "q"]


def test_fanout_example(spark):
    # One state-quarter: two types (10, 5 transactions; 100, 50 amount), three brands (6, 3, 1 users).
    trans = spark.createDataFrame([("a", 2020, 1, "t1", 10, 100.0), ("a", 2020, 1, "t2", 5, 50.0)],
                                  "s string, y int, q int, t string, n bigint, amt double")
    users = spark.createDataFrame([("a", 2020, 1, "b1", 6), ("a", 2020, 1, "b2", 3), ("a", 2020, 1, "b3", 1)],
                                  "s string, y int, q int, b string, u bigint")
    assert pair_join(trans, users, KEYS).count() == 6
    row = paired_sums(trans, users, KEYS, ["s"], {"n": "n", "amt": "amt", "u": "u"}).first()
    assert (row["n"], row["amt"], row["u"]) == (45, 450.0, 20)


def _random_facts(spark, seed):
    rnd = random.Random(seed)
    states = ["a", "b", None]
    trans, users = [], []
    for _ in range(120):
        trans.append((rnd.choice(states), rnd.choice([2020, 2021, None]), rnd.choice([1, 2]),
                      rnd.choice(["t1", "t2", None]), rnd.choice([1, 2, 3, None]),
                      rnd.choice([1.5, 2.25, None, 10.0])))
    for _ in range(80):
        users.append((rnd.choice(states), rnd.choice([2020, 2021, None]), rnd.choice([1, 2]),
                      rnd.choice(["b1", "b2", None]), rnd.choice([4, 5, None])))
    t = spark.createDataFrame(trans, "s string, y int, q int, t string, n bigint, amt double")
    u = spark.createDataFrame(users, "s string, y int, q int, b string, u bigint")
    return t, u


@pytest.mark.parametrize("by", [["s"], ["s", "y"], ["t"], ["s", "b"], ["y", "q"], ["t", "b"]])
def test_paired_sums_equal_sums_over_the_pairs(spark, by):
    t, u = _random_facts(spark, 7)
    sums = {"n": "n", "amt": "amt", "u": "u"}
    fast = paired_sums(t, u, KEYS, by, sums)
    brute = pair_join(t, u, KEYS).groupBy(*by).agg(*[F.sum(c).alias(o) for o, c in sums.items()])
    def key(r):
        return tuple((v is None, v) for v in r)

    a = sorted([tuple(r) for r in fast.select(*by, *sums).collect()], key=key)
    b = sorted([tuple(r) for r in brute.select(*by, *sums).collect()], key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            assert (p is None and q is None) or p == q or math.isclose(p, q, rel_tol=1e-12)


SERIES = [(2018, 100), (2019, 150), (2021, 300), (2022, 0), (2023, 30)]


def test_calendar_growth(spark):
    df = spark.createDataFrame([("a", y, v) for y, v in SERIES], "s string, y int, v bigint")
    got = [r["g"] for r in calendar_growth(df, ["s"], "y", "v", "g").orderBy("y").collect()]
    assert got == [None, 0.5, None, -1.0, None]


def test_previous_row_growth(spark):
    df = spark.createDataFrame([("a", y, v) for y, v in SERIES], "s string, y int, v bigint")
    got = [r["g"] for r in previous_row_growth(df, ["s"], "y", {"v": "g"}).orderBy("y").collect()]
    assert got == [None, 0.5, 1.0, -1.0, None]


def test_previous_row_growth_fills_forward(spark):
    df = spark.createDataFrame([("a", 2018, 100), ("a", 2019, None), ("a", 2020, 150)], "s string, y int, v bigint")
    got = [r["g"] for r in previous_row_growth(df, ["s"], "y", {"v": "g"}).orderBy("y").collect()]
    assert got == [None, 0.0, 0.5]


def test_null_state_is_a_state_of_its_own(spark):
    df = spark.createDataFrame([(None, 2018, 100), (None, 2019, 150), ("a", 2019, 10)], "s string, y int, v bigint")
    got = {(r["s"], r["y"]): r["g"] for r in previous_row_growth(df, ["s"], "y", {"v": "g"}).collect()}
    assert got[(None, 2019)] == 0.5 and got[("a", 2019)] is None


def test_ties_take_the_smaller_keys(spark):
    df = spark.createDataFrame([("s", d, 7.0) for d in "fedcba"], "s string, d string, v double")
    assert [r["d"] for r in top_n_per_group(df, ["s"], "v", 5, ["d"]).orderBy("d").collect()] == list("abcde")
    assert [r["d"] for r in top_k(df, "v", 2, ["s", "d"]).collect()] == ["a", "b"]


def test_null_measure_ranks_last(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0), ("c", -5.0)], "k string, v double")
    assert [r["k"] for r in top_k(df, "v", 3, ["k"]).collect()] == ["b", "c", "a"]


def test_row_ids_are_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") % 13).drop("id")
    ids = with_row_ids(df)
    stats = ids.agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.count("*")).first()
    assert tuple(stats) == (1, 1000, 1000, 1000)
    assert sorted(r["x"] for r in ids.collect()) == sorted(r["x"] for r in df.collect())


def test_duplicate_keys_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("a",), ("a",)], "k string")
    assert duplicate_count(df, ["k"]).first()["duplicates"] == 3


def _long(spark, values):
    return spark.createDataFrame([("t", "c", float(v)) for v in values],
                                 "table_name string, column_name string, value double")


def test_exact_quartiles_interpolate(spark):
    q = exact_quantiles(_long(spark, [1, 2, 3, 4]), {"q1": 0.25, "q3": 0.75}).first()
    assert (q["q1"], q["q3"]) == (1.75, 3.25)


def test_fences_and_outliers_both_rules(spark):
    values = _long(spark, [1, 2, 3, 4, 5, 6, 7, 8, 100])
    fences = iqr_fences(exact_quantiles(values, {"q1": 0.25, "q3": 0.75}))
    f = fences.first()
    assert (f["q1"], f["q3"], f["lower_fence"], f["upper_fence"]) == (3.0, 7.0, -3.0, 13.0)
    c = count_outside(values, fences).first()
    assert (c["outliers"], c["reference_outliers"]) == (1, 8)


def test_exact_quartiles_with_a_heavily_repeated_value(spark):
    values = [5.0] * 3000 + [float(i) for i in range(1000)]
    got = exact_quantiles(_long(spark, values).repartition(9), {"q1": 0.25, "q3": 0.75}).first()
    s = sorted(values)
    for q, name in ((0.25, "q1"), (0.75, "q3")):
        pos = q * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert got[name] == s[lo] + (pos - lo) * (s[hi] - s[lo])


def test_approx_quartiles_are_close_values_of_the_column(spark):
    values = [float(i * 7 % 1009) for i in range(5000)]
    got = approx_quantiles(_long(spark, values), {"q1": 0.25, "q3": 0.75}).first()
    s = sorted(values)
    for q, name in ((0.25, "q1"), (0.75, "q3")):
        assert got[name] in s
        ranks = [i for i, v in enumerate(s) if v == got[name]]
        assert min(abs(r - q * len(s)) for r in ranks) <= 0.001 * len(s) + 1


def test_latest_versions(spark):
    rows = [("k1", 1, "old"), ("k1", 3, "new"), ("k1", 2, "mid"), ("k2", 1, "only"), ("k2", 1, "only"),
            (None, 5, "nullkey"), (None, 6, "nullkey-new")]
    df = spark.createDataFrame(rows, "k string, extracted_at int, v string")
    got = {r["k"]: r["v"] for r in latest_versions(df, ["k"]).collect()}
    assert got == {"k1": "new", "k2": "only", None: "nullkey-new"}
    # Order does not matter and merging again changes nothing.
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema)
    again = latest_versions(latest_versions(shuffled, ["k"]).unionByName(df), ["k"])
    assert {r["k"]: r["v"] for r in again.collect()} == got


def test_every_pair_is_formed_once(spark):
    left = spark.createDataFrame([(k, i) for k, i in itertools.product(["a", None], range(3))], "k string, i int")
    right = spark.createDataFrame([(k, j) for k, j in itertools.product(["a", None, "b"], range(2))],
                                  "k string, j int")
    assert pair_join(left, right, ["k"]).count() == 2 * 3 * 2


def test_bracketed_quartiles_equal_sorting_everything(spark):
    draw = np.random.default_rng(8)
    columns = {"few": [3.0, 1.0], "one": [7.0], "same": [2.0] * 500, "many": draw.normal(0, 1e6, 30_000).round(), "skewed": draw.zipf(1.5, 20_000).astype(float)}
    rows = [("t", name, float(v)) for name, values in columns.items() for v in values]
    values = spark.createDataFrame(rows, "table_name string, column_name string, value double").repartition(7)
    for accuracy in (100, 10_000):
        found = {r["column_name"]: (r["q1"], r["q3"], r["top"]) for r in exact_quantiles(values, {"q1": 0.25, "q3": 0.75, "top": 1.0}, accuracy).collect()}
        assert found == {n: pytest.approx(tuple(np.quantile(v, [0.25, 0.75, 1.0])), rel=1e-15) for n, v in columns.items()}
