"""Column helpers on small hand-made rows, odd values included."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import clean_name, color_ramp, elevation, fixed2, round_half_even, thousands, title_case


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw, cleaned", [
    (" North-East & Isles_2 ", "north east and isles 2"),
    ("A&B", "aandb"),
    ("east-", "east"),
    ("\tbinad-noshi", "binad noshi"),
    ("Tuhat-&-Goreli ", "tuhat and goreli"),
    ("tuhat-and-goreli", "tuhat and goreli"),
    ("RADRI-KESSA", "radri kessa"),
    ("sabad_kerli", "sabad kerli"),
    ("two  inner  spaces", "two  inner  spaces"),
    ("", ""),
    (None, None),
])
def test_clean_name(spark, raw, cleaned):
    assert one(spark, clean_name, raw) == cleaned


def test_clean_name_is_idempotent(spark):
    rows = [(" North-East & Isles_2 ",), ("a - b",), ("x_&_y",), (" -z- ",)]
    df = spark.createDataFrame(rows, "x string").select(clean_name("x").alias("once"))
    again = df.select("once", clean_name("once").alias("twice")).collect()
    assert all(r["once"] == r["twice"] for r in again)


@pytest.mark.parametrize("raw, titled", [
    ("north-east o'neil", "North-East O'Neil"),
    ("goora noora pradesh", "Goora Noora Pradesh"),
    ("ALL CAPS", "All Caps"),
    ("x2y", "X2Y"),
    ("", ""),
    (None, None),
])
def test_title_case(spark, raw, titled):
    assert one(spark, title_case, raw) == titled


@pytest.mark.parametrize("value", [2.675, 0.125, 0.375, 1.005, 2.5, -2.675, 1234.5678, 0.0, 1e-9,
                                   524.9435814389001, 4474.109732804724, 99.995, 12345678.125])
def test_round_half_even_matches_python(spark, value):
    got = one(spark, lambda c: round_half_even(c, 2), value, "x double")
    assert got == round(value, 2)
    assert one(spark, lambda c: fixed2(c), value, "x double") == f"{value:.2f}"
    assert one(spark, lambda c: fixed2(c, grouped=True), value, "x double") == f"{value:,.2f}"


def test_thousands(spark):
    assert one(spark, thousands, 1234567, "x bigint") == "1,234,567"
    assert one(spark, thousands, 0, "x bigint") == "0"


def test_color_ramp_and_elevation(spark):
    # min 100, max 300: amounts 100, 200, 300 and an unmatched 0.
    df = spark.createDataFrame([(100.0,), (200.0,), (300.0,), (0.0,)], "a double")
    lo, hi = F.lit(100.0), F.lit(300.0)
    span = F.greatest(F.lit(1.0), hi - lo)
    got = [r["c"] for r in df.select(color_ramp((F.col("a") - lo) / span).alias("c")).collect()]
    assert got == [[40, 220, 200], [147, 130, 120], [255, 40, 40], [0, 255, 255]]
    e = spark.createDataFrame([(300.0,)], "a double").select(
        elevation(F.col("a"), F.lit(300.0), 50000).alias("area"),
        elevation(F.col("a"), F.lit(300.0), 20000).alias("point")).first()
    assert math.isclose(e["area"], 298.2107, abs_tol=1e-4)
    assert math.isclose(e["point"], 295.5665, abs_tol=1e-4)


def test_rounding_equals_pythons_for_all_sizes(spark):
    draw = random.Random(4)
    values = [draw.choice([-1, 1]) * draw.random() * 10 ** draw.uniform(-3, 17) for _ in range(60_000)]
    values += [draw.randrange(10**9) / 8 for _ in range(5000)] + [0.0, 2.675, 0.125, 0.375, -0.125, 0.995, 2.0**53, 1e300, 45_035_996_273_704.625]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_half_even("v", 2).alias("r")).collect()
    assert [(v, r) for v, r in rows if r != round(v, 2)] == []
