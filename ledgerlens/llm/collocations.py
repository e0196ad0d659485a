"""Mines phrases whose words occur together more often than chance has it.

A phrase must be frequent, and the n-grams of a corpus are far too many to count
them all. So there are two passes over the texts. The first one hashes all n-grams and sums
them up in Misra-Gries summaries, one for each part of the hash range. A summary with
more counters than its n-grams' total divided by the threshold loses no frequent
n-gram, however the texts are split and merged. The second pass counts exactly
what the summaries left. Both passes send sums of blocks of text, so a very
frequent phrase costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import join_per_key, pin, read_table, text_of
from ledgerlens.llm.word_hashes import mixed, slices, text_bytes, word_hashes

BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"  # end a piece of text; no phrase goes over them
BLANKS = b" \t"
LONGEST = 5
_BLOCK = 1 << 20  # words summed up at a time
_PART_GRAMS = 1 << 23  # n-grams of a part of the hash range, about
_FILTER_BITS = 28  # of the survivors' bitmap, at most: 32 MB
_KEY = np.uint64(32)


class _Grams:
    """The hashed n-grams of a batch of texts, in blocks of words."""

    def __init__(self, texts: pa.BinaryArray, languages: np.ndarray):
        self.data, edges = text_bytes(texts)
        hashes, self.starts, self.ends = word_hashes(self.data, edges, BREAKS + BLANKS)
        text = np.searchsorted(edges, self.starts, "right") - 1
        self.language = languages[text]
        # A new piece begins where a text does, or where the gap before a word holds a break.
        broken = np.zeros(256, bool)
        broken[list(BREAKS)] = True
        gaps = np.add.reduceat(broken[self.data], self.starts, dtype=np.int64) if len(self.starts) else np.zeros(0, np.int64)
        new = np.ones(len(hashes) + 1, bool)
        new[1:-1] = (text[1:] != text[:-1]) | (gaps[:-1] > 0)
        edges = np.flatnonzero(new)
        self.left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(hashes))  # words up to the piece's end
        self.hashes = mixed(hashes ^ self.language)

    def blocks(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each block its first word, and for each length the n-grams' hashes and first words."""
        words = self.hashes
        for at in range(0, len(words), _BLOCK):
            to = min(at + _BLOCK, len(words))
            grams, first = words[at:to], np.arange(at, to)
            found = [(grams, first)]
            for n in range(1, LONGEST):
                longer = self.left[first] > n
                grams, first = grams[longer], first[longer]
                grams = mixed(grams + np.uint64(n)) ^ words[first + n]
                found.append((mixed(grams), first))
            yield found


def _languages(column: pa.Array) -> np.ndarray:
    """A number for each language name, the same in all tasks."""
    data, edges = text_bytes(column.cast(pa.binary()))
    known: dict[bytes, int] = {}
    out = np.zeros(len(edges) - 1, np.uint64)
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        name = data[a:b].tobytes()
        if name not in known:
            codes = np.frombuffer(name, np.uint8).astype(np.uint64)
            known[name] = int(mixed(codes * np.uint64(257) + np.arange(1, len(codes) + 1, dtype=np.uint64)).sum()) if len(codes) else 0
        out[i] = known[name]
    return out


def _part_counts(batches: Iterator[pa.RecordBatch], part_bits: int) -> Iterator[pa.RecordBatch]:
    """Sums of blocks: a row of mass alone and a row of counters for each part of the hash range."""
    bounds = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits) if part_bits else np.zeros(0, np.uint64)
    for batch in slices(batches, 1):
        for found in _Grams(batch.column(1), _languages(batch.column(0))).blocks():
            hashes, counts = np.unique(np.concatenate([grams for grams, _ in found]), return_counts=True)
            cuts = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
            keys = (hashes << np.uint64(part_bits) >> _KEY).astype(np.uint32)
            rows = []
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    often = np.flatnonzero(counts[a:b] > 1)
                    rows.append((part, int(counts[a:b].sum()), None, None, None))
                    rows.append((part, 0, keys[a:b].tobytes(), keys[a:b][often].tobytes(), (counts[a:b][often] - 1).astype(np.uint32).tobytes()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                                  names=["part", "mass", "keys", "repeated", "more"])


class MisraGries:
    """A mergeable summary of counts by 32-bit key, with at most `capacity` counters after a merge.

    A key's counter is at most `lost` below its true count, and `lost` never exceeds
    the summed counts divided by the capacity.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._held: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Takes in counters. They are merged once they outnumber the capacity."""
        self._held.append((keys, counts))
        self._size += len(keys)
        if self._size > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self._held]])
        counts = np.concatenate([self.counts, *[c for _, c in self._held]])
        self._held, self._size = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ np.uint32(1))) if len(keys) else np.zeros(0, np.int64)
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            cut = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            kept = counts > cut
            keys, counts, self.lost = keys[kept], counts[kept] - cut, self.lost + int(cut)
        self.keys, self.counts = keys, counts


def _survivors(batches: Iterator[pa.RecordBatch], threshold: int, spare: int) -> Iterator[pa.RecordBatch]:
    """The keys of each part that may occur `threshold` times. Parts come one after the other, masses first."""
    part, mass, summary = None, 0, None

    def ended() -> pa.RecordBatch:
        summary.merge()
        keys = summary.keys[summary.counts + summary.lost >= threshold]
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([len(keys)], pa.int64()), pa.array([keys.tobytes()], pa.binary())],
                               names=["part", "n", "keys"])

    for batch in batches:
        for row in range(batch.num_rows):
            here, own, keys, repeated, more = (c[row].as_py() for c in batch.columns)
            if here != part:
                if summary:
                    yield ended()
                part, mass, summary = here, 0, None
            if keys is None:
                mass += own
                continue
            summary = summary or MisraGries(spare * (mass // threshold + 1))
            keys = np.frombuffer(keys, np.uint32)
            summary.add(keys, np.ones(len(keys), np.int64))
            summary.add(np.frombuffer(repeated, np.uint32), np.frombuffer(more, np.uint32).astype(np.int64))
    if summary:
        yield ended()


def _bitmap(survivors: DataFrame, part_bits: int) -> np.ndarray:
    """A bitmap over the upper bits of the survivors' hashes. Its size is bounded; a full one only lets more n-grams through."""
    n = survivors.agg(F.sum("n")).first()[0] or 0
    bits = min(max((64 * n).bit_length(), part_bits + 3), _FILTER_BITS)

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for keys in batch.column("keys").to_pylist():
                region = np.zeros(1 << bits - part_bits, np.uint8)
                region[np.frombuffer(keys, np.uint32) >> np.uint32(32 - bits + part_bits)] = 1
                out.append(np.packbits(region, bitorder="little").tobytes())
            yield pa.record_batch([batch.column("part"), pa.array(out, pa.binary())], names=["part", "region"])

    bitmap = np.zeros((1 << part_bits, 1 << bits - part_bits - 3), np.uint8)
    for row in survivors.mapInArrow(regions, "part int, region binary").toLocalIterator():
        bitmap[row["part"]] = np.frombuffer(row["region"], np.uint8)
    return bitmap.ravel()


def frequent_phrases(texts: DataFrame, threshold: int, spare: int = 4) -> DataFrame:
    """Rows (lang, phrase, size, n) of all phrases of 1 to 5 words that occur at least `threshold` times.

    `texts` has the columns lang and text, both without nulls and the text as bytes. The row of size 0
    holds a language's number of words. Summaries hold `spare` times the counters they need, which keeps
    most n-grams below the threshold out of the second pass.
    """
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    part_bits = min(max((total // _PART_GRAMS).bit_length(), 4), 20)  # a text has about as many n-grams as bytes
    parts = texts.mapInArrow(lambda b: _part_counts(b, part_bits), "part int, mass bigint, keys binary, repeated binary, more binary")
    ordered = parts.repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull())
    survivors = pin(ordered.mapInArrow(lambda b: _survivors(b, threshold, spare), "part int, n bigint, keys binary"))
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(survivors, part_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        shift = np.uint64(64 - (8 * len(bitmap)).bit_length() + 1)
        for batch in slices(batches, 1):
            numbers, names = _languages(batch.column(0)), batch.column(0).to_pylist()
            name_of = dict(zip(numbers.tolist(), names))
            grams = _Grams(batch.column(1), numbers)
            for found in grams.blocks():
                languages, words = np.unique(grams.language[found[0][1]], return_counts=True)
                rows = [(name_of[k], "", 0, n) for k, n in zip(languages.tolist(), words.tolist())]
                for size, (hashes, first) in enumerate(found, 1):
                    place = hashes >> shift
                    known = np.flatnonzero(bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                    order = known[np.argsort(hashes[known], kind="stable")]
                    new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
                    at = first[order[new]]
                    spans = zip(grams.starts[at].tolist(), grams.ends[at + size - 1].tolist())
                    phrases = [b" ".join(grams.data[a:b].tobytes().lower().split()).decode("utf-8", "replace") for a, b in spans]
                    counts = np.diff(new, append=len(order))
                    rows += zip([name_of[k] for k in grams.language[at].tolist()], phrases, [size] * len(at), counts.tolist())
                columns = list(zip(*rows)) or [()] * 4
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                                      names=["lang", "phrase", "size", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, n bigint")
    sums = counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    found = pin(sums.where((F.col("n") >= threshold) | (F.col("size") == 0)))
    shared.destroy()
    return found


def _exact(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def collocations(docs: DataFrame, threshold: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's `top` phrases of 2 to 5 words by how far their parts attract each other.

    A phrase occurs `a` >= `threshold` times in the language's n words. Cut in two
    after any word, its parts occur l and r times; the cut with the lowest
    score, floor(1000 * a * n / (l * r)), counts, the first of equal ones. A phrase
    goes when it never occurs outside one and the same longer phrase.

    Words are runs of characters other than blanks and tabs, with A-Z in lower case;
    phrases never go over a line's end or one of `.,;:!?`. Null texts are empty, a null language is `und`,
    repeated rows count as often as they occur, and other columns are ignored. An
    empty table gives an empty result. Products are decimals of up to 38 digits.

    Returns lang, rank (from 1), phrase, a, l, r, n and score.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), text_of(text).cast("binary").alias("text"))
    found = frequent_phrases(texts, threshold)
    counts = found.where("size > 0").select("lang", "phrase", F.col("n").alias("f"))
    phrases = found.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))

    # A phrase that never occurs without one more word before or behind it.
    inner = F.explode(F.array(F.expr("slice(_words, 1, size(_words) - 1)"), F.expr("slice(_words, 2, size(_words) - 1)")))
    longer = phrases.select("lang", inner.alias("_inner"), "a").groupBy("lang", F.array_join("_inner", " ").alias("phrase")).agg(F.max("a").alias("_longer"))
    own = join_per_key(phrases, longer, ["lang", "phrase"], "left").where("_longer IS NULL OR _longer < a")

    cuts = own.withColumn("_k", F.explode(F.expr("sequence(1, size(_words) - 1)")))
    cuts = cuts.withColumn("_left", F.array_join(F.expr("slice(_words, 1, _k)"), " "))
    cuts = cuts.withColumn("_right", F.array_join(F.expr("slice(_words, _k + 1, size(_words))"), " ")).drop("_words", "_longer")
    for part, name in (("_left", "l"), ("_right", "r")):
        cuts = join_per_key(cuts, counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    cuts = join_per_key(cuts, found.where("size = 0").select("lang", "n"), ["lang"])
    product = _exact(F.lit(1000) * F.col("a")) * _exact("n")
    cuts = cuts.withColumn("_product", product).withColumn("_parts", _exact("l") * _exact("r")).withColumn("score", F.expr("_product div _parts"))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "_k", "l", "r")).alias("_cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def document_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents table."""
    return collocations(read_table(spark, source, "documents"))
