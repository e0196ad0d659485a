"""Quality classification by the perplexity of a character n-gram model.

The model is interpolated modified Kneser-Ney over runs of five characters,
trained on all trusted texts. Texts are reduced to n-gram counts where they lie;
the counts are then added up, joined with those of shorter n-grams and turned
into probabilities as Spark tables.

For scoring, the model is cut into shards of bounded size. A shard holds
whatever is needed after certain pairs of characters, so each position of a text
is scored by exactly one shard. Each shard is broadcast in turn and read against
all texts, and the sums are added up. The number of shards follows from the size of the model.

A document is rejected when its perplexity clearly exceeds that of most trusted
texts of its language that the model has not been trained on. Languages with too
few such texts keep all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import broadcast_keys, join_per_key, pin, read_table, text_of, without_ids

ORDER = 5
BITS = 12  # of a character's class
_PAIR = (1 << 2 * BITS) - 1
_BLOCK = 1_000_000  # characters counted at a time


def _mask(n: int) -> int:
    return (1 << BITS * n) - 1


def ngram_keys(text: bytes) -> np.ndarray:
    """For each character, its class and those of the four before it, as one integer.

    Characters below U+0C00 are classes of their own, the others share 1024 classes.
    """
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4").astype(np.int64)
    classes = np.where(points < 3072, points, 3072 + points % 1024)
    padded = np.concatenate([np.zeros(ORDER - 1, np.int64), classes])
    keys = padded[ORDER - 1:].copy()
    for back in range(1, ORDER):
        keys |= padded[ORDER - 1 - back:len(padded) - back] << BITS * back
    return keys


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(blocks: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(blocks), return_counts=True)
        return pa.record_batch([grams, n], names=["gram", "n"])

    held, size = [], 0
    for batch in batches:
        for t in batch.column(0):
            keys = ngram_keys(t.as_py())
            held.append(keys)
            size += len(keys)
            if size >= _BLOCK:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def _discounts(grams: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney, from how many n-grams occur 1 to 4 times."""
    n = [None, *grams.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()]
    if not all(n[1:]):
        return [0.5, 1.0, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    return [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.01), i - 0.01) for i in (1, 2, 3)]


def train(texts: DataFrame) -> DataFrame:
    """The model of a one-column table of UTF-8 texts.

    Returns rows (kind, gram, value): for kind n > 0 the log probability of an
    n-gram's last character, for kind -n the log weight that goes to
    shorter n-grams after n - 1 given characters.
    """
    grams = texts.mapInArrow(_counted, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    orders = {ORDER: pin(grams)}
    for n in range(ORDER - 1, 0, -1):  # the different characters seen before each shorter n-gram
        shorter = F.col("gram").bitwiseAND(F.lit(_mask(n)))
        orders[n] = pin(orders[n + 1].groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")))

    model, lower = None, None
    for n in range(1, ORDER + 1):
        one, two, more = _discounts(orders[n])
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        counts = orders[n].withColumn("context", F.shiftright("gram", BITS)).withColumn("off", off)
        contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"))
        joined = join_per_key(counts, contexts, ["context"])
        if lower is None:
            joined = joined.withColumn("below", F.lit(1.0 / (1 << BITS)))
        else:
            joined = join_per_key(joined.withColumn("suffix", F.col("gram").bitwiseAND(F.lit(_mask(n - 1)))), lower, ["suffix"])
        chance = (F.col("n") - F.col("off")) / F.col("total") + F.col("rest") * F.col("below")
        scored = pin(joined.select("gram", chance.alias("below")))
        lower = scored.withColumnRenamed("gram", "suffix")
        rows = scored.select(F.lit(n).alias("kind"), "gram", F.log("below").alias("value")).unionByName(
            contexts.select(F.lit(-n).alias("kind"), F.col("context").alias("gram"), F.log("rest").alias("value")))
        model = rows if model is None else model.unionByName(rows)
    return pin(model)


def _shard_of(pair: Column | np.ndarray, shards: int):
    return pair % shards


def _log_likelihood(keys: np.ndarray, tables: dict[int, tuple[np.ndarray, np.ndarray]]) -> float:
    """The sum over positions, each by its longest known n-gram."""
    def look_up(kind: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grams, values = tables[kind]
        at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
        known = grams[at] == wanted
        return known, values[at[known]]

    total, keys = 0.0, np.sort(keys)
    for n in range(ORDER, 0, -1):
        if n in tables:
            known, values = look_up(n, keys)
            total += values.sum()
            keys = keys[~known]
            if not len(keys):
                return total
            total += look_up(-n, keys >> BITS)[1].sum()
        keys = keys & _mask(n - 1)
    return total - len(keys) * BITS * log(2)


def log_likelihoods(docs: DataFrame, model: DataFrame, key: str, text: str, shard_rows: int = 2_000_000) -> DataFrame:
    """Rows (`key`, value, chars) with the log likelihood of each row's text."""
    shards = ceil(model.count() / shard_rows) or 1
    # The last two characters of the context; short n-grams, at most 2^24, are in every shard.
    pair = F.when(F.col("kind") > 2, F.shiftright("gram", BITS)).when(F.col("kind") < -2, F.col("gram")).bitwiseAND(F.lit(_PAIR))
    source = docs.select(key, text_of(text).cast("binary").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    passes = []
    for shard in range(shards):
        held = model.where(pair.isNull() | (_shard_of(pair, shards) == shard)).toArrow()
        kinds, grams, values = (held.column(c).to_numpy() for c in ("kind", "gram", "value"))
        tables = {}
        for k in np.unique(kinds):
            rows = np.flatnonzero(kinds == k)
            rows = rows[np.argsort(grams[rows])]
            tables[int(k)] = (grams[rows], values[rows])
        shared = docs.sparkSession.sparkContext.broadcast(tables)

        def run(batches: Iterator[pa.RecordBatch], shard=shard, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values, sizes = [], []
                for t in batch.column(1):
                    keys = ngram_keys(t.as_py())
                    sizes.append(len(keys) if shard == 0 else 0)
                    if shards > 1:
                        keys = keys[_shard_of((keys >> BITS) & _PAIR, shards) == shard]
                    values.append(float(_log_likelihood(keys, shared.value)) if len(keys) else 0.0)
                yield pa.record_batch([batch.column(0), pa.array(values, pa.float64()), pa.array(sizes, pa.int64())],
                                      names=[key, "value", "chars"])

        passes.append(pin(source.mapInArrow(run, f"`{key}` {kind}, value double, chars bigint")))
        shared.destroy()
    return reduce(DataFrame.unionByName, passes).groupBy(key).agg(F.sum("value").alias("value"), F.sum("chars").alias("chars"))


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.9, margin: float = 1.2, prior_chars: int = 50,
                     least: int = 2, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Rows (`key`, lang, perplexity, limit, kept), one for each key of `docs`.

    `trusted` lists the keys of trusted documents. The model learns from four
    fifths of them. The rest give each language's limit: `margin` times the
    `quantile` of their perplexities. A named language with fewer than `least` such
    texts has no limit and keeps all its documents, as the model may know
    nothing of it. A null language takes the limit of all together. A document goes when its
    perplexity is over the limit; as a few characters prove little, `prior_chars` characters
    of its language's median perplexity are averaged in first. Null and empty
    texts have no perplexity and stay, as does everything when no text is
    trusted. Rows that repeat a key are judged together.
    """
    trusted = broadcast_keys(pin(trusted.select(F.col(key).alias("_trusted")).where("_trusted IS NOT NULL").distinct()))
    held = F.pmod(F.xxhash64(key), F.lit(5)) == 0
    learned = docs.select(key, text).where(~held).join(trusted, docs[key] == trusted["_trusted"], "left_semi")
    model = train(learned.select(text_of(text).cast("binary").alias("text")))

    rows = docs.select(F.struct(F.col(key).alias("id"), F.col(lang).alias("lang")).alias("_row"), text)
    scored = log_likelihoods(rows, model, "_row", text).select("_row.*", "value", "chars")
    per_key = scored.groupBy("id").agg(F.min("lang").alias("lang"), (-F.sum("value")).alias("nats"), F.sum("chars").alias("chars"))
    scored = pin(per_key)

    unseen = scored.join(trusted, scored["id"] == trusted["_trusted"], "left_semi")
    unseen = unseen.where((F.pmod(F.xxhash64("id"), F.lit(5)) == 0) & (F.col("chars") > 0))
    points = F.percentile_approx(F.col("nats") / F.col("chars"), [0.5, quantile], 10_000)
    by_lang = unseen.groupBy("lang").agg(points.alias("_points"), F.count(F.lit(1)).alias("_texts"))
    by_lang = by_lang.where((F.col("_texts") >= least) & F.col("lang").isNotNull()).drop("_texts")
    overall = F.lit(unseen.agg(points).first()[0]).cast("array<double>")
    found = join_per_key(scored, by_lang, ["lang"], "left").withColumn("_points", F.when(F.col("lang").isNull(), overall).otherwise(F.col("_points")))
    found = found.withColumn("limit", F.exp(F.col("_points")[1]) * margin)
    evidence = (F.col("nats") + prior_chars * F.col("_points")[0]) / (F.col("chars") + prior_chars)
    return found.select(
        F.col("id").alias(key), "lang", F.when(F.col("chars") > 0, F.exp(F.col("nats") / F.col("chars"))).alias("perplexity"), "limit",
        F.coalesce((F.col("chars") == 0) | (F.exp(evidence) <= F.col("limit")), F.lit(True)).alias("kept"))


def trusted_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Perplexity and verdict for each row of the documents table, trusting documents labelled good."""
    return classify_quality(read_table(spark, source, "documents"), trusted_documents(spark, source))


def drop_low_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """`docs` without the documents whose perplexity is too high."""
    return without_ids(docs, classify_quality(docs, trusted).where(~F.col("kept")))
