"""Near-duplicate detection by a similarity join on chosen paths of minwise tokens.

A document is the set of its word pairs, and documents are linked when their sets
overlap by 80 % or more. Trees divide the sets: each node of a tree picks two random orders
of all word pairs, and a set moves to the two children that its first pair in these orders names.
Similar sets mostly have the same first pair, so a linked pair stays together in a tree of any depth
with a chance of at least 94 %, and several independent trees miss next to none. Branching ends
where a node is small, and there all sets are compared.

Some nodes hardly shrink, as their sets resemble each other. They are not split further. In the first tree, all
sets of such a node are compared with some of them, which links most. The trees find much the same large nodes again and
again, so nodes that agree in a random member of their largest group become one. Sets then go if too many of their word pairs
occur in no other set of a large node: nothing can be linked to them. Finally, in every tree, all sets outside the
node's largest group are compared with the whole node, so no pair of groups is left out. This is done in
blocks: no task holds a large group, and no pairs within it are formed.

Comparisons use 64-byte sketches. Sets that look alike go to a family, whose links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import broadcast_keys, join_per_key, pin, read_table, text_of, whole_groups
from ledgerlens.llm.components import smallest_reachable
from ledgerlens.llm.word_hashes import mixed, slices, text_bytes, word_hashes

BLANKS = b" \t\n\x0b\x0c\r"
ORDERS = 64
SMALL = 32  # sets of a node that are all compared
_BLOCK = 128  # sets of a large node compared with as many others
_LOOKS_ALIKE = 36  # of 64 equal sketch bytes; at 80 % overlap, 2 in a million pairs have fewer
_FACTORS = mixed(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.BinaryArray) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different pairs of neighbouring words, or of its only word."""
    data, edges = text_bytes(texts)
    words, starts, _ = word_hashes(data, edges, BLANKS)
    bounds = np.searchsorted(starts, edges)
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = words[a:b]
        pairs = np.sort(mixed(own[:-1] * np.uint64(3) + own[1:]) if b - a > 1 else own)
        yield pairs[np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))]


def first_elements(elements: np.ndarray) -> np.ndarray:
    """The smallest element of a set in each of 64 random orders, cut to 32 bits."""
    least = np.full(ORDERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), 4096):
        least = np.minimum(least, (elements[at:at + 4096, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _set_name(elements: np.ndarray) -> int:
    """A 64-bit name; equal sets have equal names."""
    places = np.arange(len(elements), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return int(mixed((mixed(elements) * places).sum(keepdims=True)).view(np.int64)[0]) if len(elements) else 0


def document_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (`key`, n_shingles, set, firsts), one for each row of `docs`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = [(len(s), _set_name(s), first_elements(s).tobytes()) for s in shingle_sets(batch.column(1))]
            sizes, names, firsts = zip(*found) if found else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(firsts, pa.binary())],
                                  names=[key, "n_shingles", "set", "firsts"])

    source = docs.select(F.col(key).cast("bigint").alias(key), text_of(text).cast("binary").alias("text"))
    return source.mapInArrow(run, f"`{key}` bigint, n_shingles bigint, set bigint, firsts binary")


def branch(sets: DataFrame, trees: range) -> DataFrame:
    """The leaves of the trees: rows (leaf, set, size), for leaves of at least two sets.

    `sets` has one row (set, firsts) for each set.
    """
    count = sets.count()
    rows = sets.select("set", "firsts", F.explode(F.array(*[F.xxhash64(F.lit(t)) for t in trees])).alias("node"), F.lit(count).alias("above"))
    leaves = None
    while True:
        order = F.pmod(F.xxhash64("node"), F.lit(ORDERS)).cast("int")
        other = (order + 1 + F.pmod(F.xxhash64("node", F.lit(1)), F.lit(ORDERS - 1)).cast("int")) % ORDERS
        children = F.array(*[F.xxhash64("node", F.lit(i), F.substring("firsts", o * 4 + 1, F.lit(4))) for i, o in enumerate((order, other))])
        rows = pin(rows.select("set", "above", F.explode(children).alias("node")))
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        rows = pin(join_per_key(rows, sizes, ["node"]))
        ended = (F.col("size") <= SMALL) | (2 * F.col("size") > F.col("above"))
        here = rows.where(ended).select(F.col("node").alias("leaf"), "set", "size")
        leaves = here if leaves is None else leaves.unionByName(here)
        rows = rows.where(~ended)
        if rows.isEmpty():
            return leaves
        rows = join_per_key(rows.select("set", "node", F.col("size").alias("above")), sets, ["set"])


def _grouped(leaves: DataFrame, groups: DataFrame) -> DataFrame:
    """The leaves of several groups, each set with its group and the leaf's main one: its size, name and smallest set."""
    rows = join_per_key(leaves, groups.withColumnRenamed("node", "set"), ["set"], "left").withColumn("group", F.coalesce("root", "set"))
    rows = pin(rows.drop("root"))
    main = rows.groupBy("leaf", "group").agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("least"))
    main = main.groupBy("leaf").agg(F.max(F.struct("n", "group", "least")).alias("main"))
    return join_per_key(rows, main, ["leaf"]).where("main.n < size")


def _merged(leaves: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (leaf, set) in which leaves with nearly the same main group are mostly one, so that their sets are compared once.

    Names of sets are random numbers, so two main groups have the same smallest one as often as they have sets in common.
    """
    return pin(_grouped(leaves, groups).select(F.col("main.least").alias("leaf"), "set").distinct())


def _with_partners(leaves: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, key: str, text: str) -> DataFrame:
    """The leaves without the sets that no other set of any of these leaves can be linked to.

    A linked set has `percent` or more of its elements in common with one other set. So a set goes
    if fewer of them occur in all the others together, and no link is lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, edges = text_bytes(batch.column(1))
            yield pa.record_batch([data.view(np.int64), np.repeat(batch.column(0).to_numpy(), np.diff(edges) // 8)], names=["element", "set"])

    wanted = pin(join_per_key(leaves.select("set").distinct(), sets.select("set", "first", "n_shingles"), ["set"]))
    owners = _elements(docs, wanted, key, text).mapInArrow(run, "element bigint, set bigint")
    owners = owners.groupBy("element").agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("set")).where("n = 1")
    alone = owners.groupBy("set").agg(F.count(F.lit(1)).alias("alone"))
    able = join_per_key(wanted, alone, ["set"], "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n_shingles"))
    left = pin(join_per_key(leaves.select("leaf", "set"), able.select("set"), ["set"]))
    return join_per_key(left, left.groupBy("leaf").agg(F.count(F.lit(1)).alias("size")), ["leaf"]).where("size > 1")


def _compared(leaves: DataFrame, groups: DataFrame, some: bool) -> DataFrame:
    """Deals the leaves' sets to comparisons: rows (leaf, i, j, set, group, asks, asked).

    `groups` has the rows (node, root) of sets that are linked already. Sets of one group need no comparison,
    and leaves with a single group go. With `some`, a large leaf is compared only with a random block
    of its sets, else all its groups are compared with each other.
    """
    rows = _grouped(leaves, groups)
    small = rows.where(F.col("size") <= SMALL).select("leaf", F.lit(0).alias("i"), F.lit(0).alias("j"), "set", "group", F.lit(True).alias("asks"), F.lit(True).alias("asked"))

    large = rows.where(F.col("size") > SMALL)
    if some:
        asks, askers = F.pmod(F.xxhash64("set", "leaf"), F.ceil(F.col("size") / _BLOCK)) == 0, F.lit(1)
    else:  # the largest group only answers
        asks, askers = F.col("group") != F.col("main.group"), F.ceil((F.col("size") - F.col("main.n")) / _BLOCK).cast("int")
    large = large.withColumn("asks", asks).withColumn("i", askers).withColumn("j", F.ceil(F.col("size") / _BLOCK).cast("int"))
    own = F.xxhash64("leaf", "set")
    asking = large.where("asks").select("leaf", F.pmod(own, F.col("i")).cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("j") - 1)).alias("j"),
                                        "set", "group", F.lit(True).alias("asks"), F.lit(False).alias("asked"))
    asked = large.select("leaf", F.explode(F.sequence(F.lit(0), F.col("i") - 1)).alias("i"), F.pmod(own, F.col("j")).cast("int").alias("j"),
                         "set", "group", F.lit(False).alias("asks"), F.lit(True).alias("asked"))
    return small.unionByName(asking).unionByName(asked)


def connected(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `count` nodes, the first node that it reaches over the links between `a` and `b`."""
    label = np.arange(count)
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
    while (label != label[label]).any():
        label = label[label]
    return label


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets that look like a set of another group in the same comparison, divided into families.

    Rows (leaf, i, j, set, group, asks, asked, sketch), sorted by comparison.
    """
    for rows, edges in whole_groups(batches, 3):
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, ORDERS)
        sets, group, asks, asked = (rows[c].to_numpy() for c in ("set", "group", "asks", "asked"))
        left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(sets))
        pairs, first = [], np.arange(len(sets))
        for apart in range(1, int(left.max())):
            first = first[left[first] > apart]
            a = first[group[first] != group[first + apart]]
            a = a[(asks[a] & asked[a + apart]) | (asked[a] & asks[a + apart])]
            a = a[(sketches[a] == sketches[a + apart]).sum(axis=1) >= _LOOKS_ALIKE]
            pairs.append(np.stack([a, a + apart], axis=1))
        found = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
        names, members = [], []
        if len(found):
            there, ends = np.unique(found, return_inverse=True)
            label = connected(len(there), *ends.reshape(-1, 2).T)
            order = np.lexsort((sets[there], label))
            for family in np.split(sets[there][order], np.flatnonzero(np.diff(label[order])) + 1):
                family = np.unique(family)
                names += [_set_name(family.view(np.uint64))] * len(family)
                members.append(family)
        yield pa.record_batch([pa.array(names, pa.int64()), np.concatenate(members) if members else pa.array([], pa.int64())], names=["family", "set"])


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the sets of a family that overlap by `percent` or more, each set with the first one it reaches.

    Rows (family, set, elements), sorted by family.
    """
    for rows, edges in whole_groups(batches):
        names = rows["set"].to_numpy()
        linked = [(names[[]], names[[]])]
        for start, end in zip(edges[:-1], edges[1:]):
            sets = [np.frombuffer(e.as_buffer(), np.uint64) for e in rows["elements"].slice(start, end - start)]
            label = connected(len(sets), *np.nonzero(_overlapping(sets, percent)))
            reached = np.flatnonzero(label != np.arange(len(sets)))
            linked.append((names[start + reached], names[start + label[reached]]))
        yield pa.record_batch([np.concatenate(c) for c in zip(*linked)], names=["a", "b"])


def _overlapping(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets share `percent` or more of all elements of either."""
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    column = np.cumsum(np.diff(elements, prepend=elements[:1]) != 0)
    shared = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        shared += has @ has.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def _elements(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """The full sets (set, elements) of the `wanted` rows (set, first), where `first` is the key of a document with that set."""
    named = wanted.select(F.col("set").alias("_set"), F.col("first").alias("_first"))
    named = broadcast_keys(named)
    source = docs.select(F.col(key).cast("bigint").alias("_key"), text_of(text).cast("binary").alias("text"))
    source = source.join(named, source["_key"].eqNullSafe(named["_first"])).select("_set", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = [(name, s.tobytes()) for name, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))) if _set_name(s) == name]
            names, elements = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(names, pa.int64()), pa.array(elements, pa.binary())], names=["set", "elements"])

    # Rows that repeat a key and a text give a set several times.
    return source.mapInArrow(run, "set bigint, elements binary").dropDuplicates(["set"])


def similar_documents(docs: DataFrame, percent: int = 80, trees: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: `key`, n_shingles, component_id and kept.

    Two documents are linked when the pairs of neighbouring words that they share are at least
    `percent` of all pairs of either. Only A-Z change case, and words are separated by ASCII blanks. A
    text of one word is that word; null and empty texts are linked with nothing.
    component_id is the smallest key that a document reaches over links, itself included, and a document is
    kept when that is its own key. Equal texts are handled as one, whatever their number.
    Null keys and repeated keys are allowed: a row with a null key gets the component of its text, and a
    repeated key belongs to the components of all its texts. Other columns are ignored; an empty table gives an
    empty result. The sketches are made for values of `percent` from 80 on.
    """
    rows = pin(document_sets(docs, key, text))
    filled = rows.where("n_shingles > 0")
    sets = pin(filled.groupBy("set").agg(F.min(key).alias("first"), F.max("firsts").alias("firsts"), F.max("n_shingles").alias("n_shingles")))
    sketch = F.expr(f"unhex(array_join(transform(sequence(0, {ORDERS - 1}), i -> hex(substring(firsts, i * 4 + 1, 1))), ''))")
    sketches = sets.select("set", sketch.alias("sketch"))
    spark = docs.sparkSession
    links, groups = None, spark.createDataFrame([], "node bigint, root bigint")
    leaves = first = branch(sets.select("set", "firsts"), range(1))
    for some in (True, False):
        if not some:
            others = branch(sets.select("set", "firsts"), range(1, trees))
            large = first.unionByName(others).where(F.col("size") > SMALL)
            leaves = others.where(F.col("size") <= SMALL).unionByName(_with_partners(_merged(large, groups), sets, docs, percent, key, text))
        compared = join_per_key(_compared(leaves, groups, some), sketches, ["set"])
        compared = compared.select("leaf", "i", "j", "set", "group", "asks", "asked", "sketch").repartition("leaf", "i", "j").sortWithinPartitions("leaf", "i", "j")
        families = pin(compared.mapInArrow(_families, "family bigint, set bigint").distinct())
        wanted = pin(join_per_key(families.select("set").distinct(), sets.select("set", "first"), ["set"]))
        elements = pin(_elements(docs, wanted, key, text))
        members = join_per_key(families, elements, ["set"]).select("family", "set", "elements").repartition("family").sortWithinPartitions("family")
        found = members.mapInArrow(lambda b: _links(b, percent), "a bigint, b bigint")
        links = pin(found if links is None else links.unionByName(found))
        groups = smallest_reachable(links)

    named = join_per_key(sets.select("set", "first"), groups.withColumnRenamed("node", "set"), ["set"], "left")
    named = pin(named.select("set", "first", F.coalesce("root", "set").alias("root")))
    components = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = pin(join_per_key(named, components, ["root"]).select("set", "component_id"))
    component = F.when(F.col("n_shingles") == 0, F.col(key)).otherwise(F.col("component_id"))
    return join_per_key(rows, named, ["set"], "left").select(
        key, "n_shingles", component.alias("component_id"), F.col(key).eqNullSafe(component).alias("kept"))


def similar_document_groups(spark: SparkSession, source: str) -> DataFrame:
    """The documents table's components of texts that overlap by 80 % of their word pairs."""
    return similar_documents(read_table(spark, source, "documents"))
