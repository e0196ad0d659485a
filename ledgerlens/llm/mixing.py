"""Mixes document sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Its documents are read in full as often
as the budget holds them all, and the rest of the budget goes to a sample: a
document of quality w draws an exponential key with rate w, and the smallest
keys are taken until their words fill the rest (Efraimidis and Spirakis).

A source may hold most of the corpus, so its keys are never sorted in one
place. Words are first summed over 4096 slices of the key range; only the slice in
which the budget runs out is sorted. The outcome is a last key for each
source, and every document is then compared with it where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, join_per_key, pin, read_table, text_of
from ledgerlens.operators.row_ids import with_row_ids

SLICES = 4096
_GROUP = ["_unnamed", "_source"]  # a null source is a source of its own


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def letter_share(text: Column) -> Column:
    """A simple quality weight: the share of letters and blanks among the characters, 0.01 at least."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.01))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, epochs: int) -> DataFrame:
    """Adds `target`, the words to take from each source.

    `sources` has the columns of a source's name and `source_size`. The sources in
    order of their names, a null name last, weigh `weights` in turn, and share
    `share` times all words. No target exceeds `epochs` times its source's
    size; what is over goes to the others by weight. Each pass needs two sums over
    the sources, nothing else reaches the Spark driver.
    """
    ranked = with_row_ids(sources.orderBy(*_GROUP), "_rank", 0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = pin(ranked.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * F.lit(float(epochs))))
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        over = F.col("_most") <= F.col("_weight") * F.lit(level)
        held, n, free = ranked.agg(F.sum(F.when(over, F.col("_most"))), F.count_if(over), F.sum(F.when(~over, F.col("_weight")))).first()
        if n == full or not free:
            break
        level, full = (total - (held or 0.0)) / free, n
    return ranked.withColumn("target", F.least(F.col("_most"), F.col("_weight") * F.lit(level))).drop("_rank", "_weight", "_most")


def sampling_plan(sized: DataFrame, weights: tuple[float, ...], share: float, epochs: int) -> DataFrame:
    """For each source: its size and target, the full passes, and the last sampled key.

    `sized` has the grouping columns, `_id`, `_size`, `_quality` and `_draw`.
    """
    sources = sized.groupBy(*_GROUP).agg(F.sum("_size").alias("source_size"), F.avg("_quality").alias("_mean"))
    targets = source_targets(sources, weights, share, epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    targets = pin(targets.withColumn("_passes", passes).withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size")))

    # exp(-key) is nearly uniform once keys are scaled by the mean quality.
    part = F.floor((1 - F.exp(-F.col("_key") * F.col("_mean"))) * (SLICES - 1)).cast("int")
    keyed = join_per_key(sized.withColumn("_key", F.col("_draw") / F.col("_quality")), targets, _GROUP).withColumn("_slice", part)
    slices = keyed.groupBy(*_GROUP, "_slice", "_rest").agg(F.sum("_size").alias("_words"))
    before = Window.partitionBy(*_GROUP).orderBy("_slice")
    slices = slices.withColumn("_upto", F.sum("_words").over(before)).withColumn("_before", F.col("_upto") - F.col("_words"))
    last = pin(slices.where("_before < _rest AND _rest <= _upto").select(*_GROUP, "_slice", "_before"))

    inside = join_per_key(keyed, last, [*_GROUP, "_slice"])
    order = Window.partitionBy(*_GROUP).orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_upto", F.sum("_size").over(order) + F.col("_before"))
    # The document in which the budget ends is taken if that brings the source nearer to its target.
    taken = inside.where(F.col("_upto") - F.col("_size") / 2 <= F.col("_rest"))
    ends = taken.groupBy(*_GROUP).agg(F.max(F.struct("_key", "_id")).alias("_end"))
    plan = join_per_key(join_per_key(targets, last, _GROUP, "left"), ends, _GROUP, "left")
    return pin(plan.select(*_GROUP, "source_size", "target", "_passes", "_mean", "_slice", "_end"))


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, epochs: int = 2, seed: int = 42, key: str = "doc_id", source: str = "source") -> DataFrame:
    """`docs` with source_size, target, size, copies and taken.

    `copies` says how often the mix reads a document, and `taken` is that many
    times its `size`. Documents are never cut, so a source ends within half a
    document of its target. Sampling depends on `seed` and `key` alone: a rerun takes
    the same documents. Rows that repeat a key are taken alike. Null texts have
    size 0, null sources form one source, and an empty table stays empty. Result
    columns replace columns of `docs` that have the same name.
    """
    # A uniform number in (0, 1) from 52 bits of a hash, and from it an exponential draw.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / float(1 << 52)
    names = [F.col(source).isNull().alias("_unnamed"), F.coalesce(source, F.lit("")).alias("_source")]
    marks = {"_id": F.col(key), "_size": size, "_quality": quality.cast("double"), "_draw": -F.log(uniform)}
    sized = pin(docs.select(*names, *[c.alias(n) for n, c in marks.items()]))
    plan = sampling_plan(sized, weights, share, epochs)

    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    rows = docs.select(*own, *names, *[c.alias(n) for n, c in marks.items()])
    rows = join_per_key(rows.withColumn("_key", F.col("_draw") / F.col("_quality")), plan, _GROUP)
    part = F.floor((1 - F.exp(-F.col("_key") * F.col("_mean"))) * (SLICES - 1)).cast("int")
    sampled = (part < F.col("_slice")) | ((part == F.col("_slice")) & (F.struct("_key", "_id") <= F.col("_end")))
    copies = F.col("_passes") + F.when(sampled, 1).otherwise(0)
    return rows.select(*own, F.col("_size").alias("size"), "source_size", "target", copies.alias("copies"),
                       (copies * F.col("_size")).alias("taken"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """The words that a mix of the documents table takes from each document.

    Sources weigh 3, 1 and 2 in turn and share one and a half times the corpus.
    """
    docs = read_table(spark, source, "documents").select("doc_id", "source", text_of().alias("text"))
    mixed = mix_sources(docs, word_count(F.col("text")), letter_share(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """`docs` with each document as often as the mix reads it; unread ones go."""
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row"))
    mixed = mix_sources(rows, word_count(text_of()), letter_share(text_of()))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.where("copies > 0").withColumn("_copy", copies).select("_row.*")
