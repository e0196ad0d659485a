"""Source targets against a plain loop, and the mix against its promises."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.llm import mixing


def slow_targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, target = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in target]
        part = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if part[s] > 2 * sizes[s]]
        if not over:
            return target | part
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]


def documents(spark):
    rows = [(i, " ".join(["word"] * (i * 7919 % 61)), None if i % 29 == 0 else f"s{min(i % 13, 6)}") for i in range(3000)]
    rows += [(5000, None, "s1"), (5001, "", "only empty"), (5002, "one", "tiny"), (7, "a b c", "s1")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("target", F.lit("clashing name"))


def test_mix_keeps_its_promises(spark):
    docs = documents(spark)
    got = mixing.mix_sources(docs, mixing.word_count(mixing.text_of()), mixing.letter_share(mixing.text_of())).toPandas()
    assert len(got) == docs.count()
    got["source"] = [s if isinstance(s, str) else None for s in got["source"]]
    by = {s: got[[x == s for x in got.source]] for s in set(got.source)}
    want = slow_targets({s: int(g["size"].sum()) for s, g in by.items()})
    for s, g in by.items():
        assert set(g.source_size) == {g["size"].sum()}
        assert abs(g.target.iloc[0] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(g.taken.sum() - want[s]) <= g["size"].max() / 2 + 1e-6
        assert (g.taken <= 2 * g["size"]).all()
    again = mixing.mix_sources(docs.repartition(5), mixing.word_count(mixing.text_of()), mixing.letter_share(mixing.text_of()))
    key = lambda df: sorted(zip(df.doc_id, df["size"], df.taken))
    assert key(got) == key(again.toPandas())


def test_better_documents_come_first(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'s' AS source", "id % 2 AS good")
    taken = mixing.mix_sources(docs, F.lit(10).cast("bigint"), F.when(F.col("good") == 1, 0.9).otherwise(0.1), share=0.5)
    picked = {r.good: r.n for r in taken.where("taken > 0").groupBy("good").agg(F.count("*").alias("n")).collect()}
    assert picked[1] > 4 * picked[0]
    assert picked[0] + picked[1] == 2000


def test_documents_are_repeated_as_often_as_taken(spark):
    docs = documents(spark).drop("target")
    out = mixing.repeat_by_mix(docs)
    assert out.columns == docs.columns
    mixed = mixing.mix_sources(docs, mixing.word_count(mixing.text_of()), mixing.letter_share(mixing.text_of()))
    assert out.count() == mixed.agg(F.sum("copies")).first()[0]


def test_empty_tables(spark):
    docs = documents(spark).drop("target").limit(0)
    assert mixing.repeat_by_mix(docs).count() == 0
