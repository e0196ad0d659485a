"""Random samples: whole rows of the table, the asked size, repeatable by seed."""

from __future__ import annotations

from collections import Counter

from ledgerlens.plans.quality import sample_rows


def test_sample_is_repeatable_and_made_of_table_rows(spark, odd):
    table = Counter(tuple(r) for r in spark.read.parquet(f"{odd}/map_transaction.parquet").collect())
    first = [tuple(r) for r in sample_rows(spark, odd, n=25, seed=7).collect()]
    again = [tuple(r) for r in sample_rows(spark, odd, n=25, seed=7).collect()]
    assert first == again and len(first) == 25
    drawn = Counter(first)
    assert all(table[row] >= k for row, k in drawn.items())


def test_sample_larger_than_the_table_returns_it_all(spark, sf0001):
    total = spark.read.parquet(f"{sf0001}/map_transaction.parquet").count()
    assert sample_rows(spark, sf0001, n=total + 10, seed=1).count() == total


def test_sample_does_not_depend_on_the_splits(spark, sf001):
    one = [tuple(r) for r in sample_rows(spark, sf001, n=9, seed=3).collect()]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert [tuple(r) for r in sample_rows(spark, sf001, n=9, seed=3).collect()] == one
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
