"""Near-duplicate groups by an exact Jaccard join of n-gram sets, with prefix filters under several token orders.

If two sets reach the threshold, they share a token among the first few of each, whatever the
order of all tokens. Candidates meet in an index of the prefixes under the first order, which
puts tokens that many texts share last. Texts that only share a passage meet there too; a short
parity bitmap of each set bounds from below how much two sets differ, and tells most of them apart
before any set is moved. The rest must also share a prefix token under a second order and under
its reverse; only then are their sets compared.

Groups of copies don't give all their pairs. Texts with the same set are one class. Every
class is first compared with one that is nearest to the front somewhere; what those
links connect needs no further comparison, so the second pass compares only classes that are still apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.frames import lists, map_blocks, one_by_one
from civiclake.llm.minhash import shingle_rows
from civiclake.llm.textarrays import Block, mix, row_blocks
from civiclake.operators.components import connected_components
from civiclake.operators.materialize import materialize

#: Tokens are counted in a table of fixed size; texts that share a bucket only make the order less apt.
BITS, SLICES = 22, 64
FILTER_BITS = 23
_MASK = np.uint64((1 << BITS) - 1)


def _row_sets(block: Block, words: int) -> Iterator[np.ndarray]:
    hashes, rows = shingle_rows(block, words)
    bounds = np.searchsorted(rows, np.arange(block.last - block.first + 1))
    return (np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:]))


def _class(tokens: np.ndarray) -> int:
    """One number for a set: equal for equal sets."""
    return int((mix(tokens) * np.uint64(0x9E3779B97F4A7C15)).sum().astype(np.int64)) if len(tokens) else 0


def _parity(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each bit, of at least as many bits as tokens, a power of two."""
    width = max(64, 1 << (len(tokens) - 1).bit_length()) if len(tokens) else 0
    hits = np.bincount((tokens & np.uint64(max(width, 1) - 1)).astype(np.int64), minlength=width)[:width]
    return np.packbits(hits & 1, bitorder="little").view("<i8")


def _survey(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """A row with class, size and parity bits for each text, then the task's token counts in slices."""
    counts, names = np.zeros(1 << BITS, np.uint32), ["id", "class", "n", "parity", "slice", "counts"]
    kind = None
    for batch in one_by_one(batches):
        kind = batch.column(0).type
        for block in row_blocks(batch.column(1)):
            size, sets = block.last - block.first, [*_row_sets(block, words)]
            buckets, found = np.unique(np.concatenate(sets) & _MASK, return_counts=True)
            counts[buckets] += found.astype(np.uint32)
            parity = pa.array([_parity(x) for x in sets], pa.list_(pa.int64()))
            columns = [pa.array([_class(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()), parity, pa.nulls(size, pa.int32()), pa.nulls(size, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, size), *columns], names=names)
    parts = [(i, x) for i, x in enumerate(np.split(counts, SLICES)) if x.any()]
    if parts:
        blank = [pa.nulls(len(parts), t) for t in (kind, pa.int64(), pa.int64(), pa.list_(pa.int64()))]
        slices = [pa.array([i for i, _ in parts], pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for _, x in parts], pa.binary())]
        yield pa.RecordBatch.from_arrays([*blank, *slices], names=names)


def _add_up(batches: Iterator[pa.RecordBatch], mean: float) -> Iterator[pa.RecordBatch]:
    """For each bucket, how far its count is above the average, in half powers of two."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(zlib.decompress(packed.as_py()), np.uint32).astype(np.uint64)
            total[i] = total[i] + part if i in total else part
    levels = [(2 * np.log2(1 + x / (1 + mean))).astype(np.uint8).tobytes() for x in total.values()]
    yield pa.RecordBatch.from_pydict({"slice": pa.array([*total], pa.int32()), "levels": pa.array(levels, pa.binary())})


def _commonness(surveyed: DataFrame) -> np.ndarray:
    mean = (surveyed.agg(F.sum("n")).first()[0] or 0) / (1 << BITS)
    sliced = surveyed.where("slice is not null").select("slice", "counts").repartition("slice")
    levels = np.zeros((SLICES, (1 << BITS) // SLICES), np.uint8)
    for i, packed in sliced.mapInArrow(partial(_add_up, mean=mean), "slice int, levels binary").collect():  # a table of fixed size
        levels[i] = np.frombuffer(packed, np.uint8)
    return levels.ravel()


def _prefix(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many tokens of a set of n hold one of every set with at least that similarity."""
    return n + (-percent * n // 100) + 1


def _prefixes(block: Block, words: int, percent: int, common, seen: set[int]) -> list:
    """Each set's first tokens, with those that few texts share in front; none for a set that the task has `seen`."""
    found, classes, sizes = [], [], []
    for tokens in _row_sets(block, words):
        classes.append(_class(tokens))
        sizes.append(len(tokens))
        if classes[-1] in seen:
            found.append(np.zeros(0, np.uint64))
            continue
        seen.add(classes[-1])
        keys = np.sort((common.value[tokens & _MASK].astype(np.uint64) << np.uint64(56)) | (mix(tokens) >> np.uint64(8)))
        found.append(keys[: _prefix(len(keys), percent) if len(keys) else 0])
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return [pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()), *lists(rows, len(found), np.concatenate(found).astype(np.int64))]


def _members(block: Block, numbers: pa.Array, words: int, wanted) -> list:
    """The wanted rows' classes and their sets in a second order, by the tokens' hashes; no set for the others."""
    use = wanted.value[numbers.to_numpy(zero_copy_only=False).astype(np.int64)]
    sets = [np.sort(tokens.astype(np.int64)) if w else np.zeros(0, np.int64) for w, tokens in zip(use, _row_sets(block, words))]
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    return [pa.array([_class(x.view(np.uint64)) for x in sets], pa.int64()), *lists(rows, len(sets), np.concatenate(sets))]


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets with a common first token at these places can still have enough in common."""
    need = f"{percent} * ({a}.n + {b}.n)"
    return F.expr(f"{100 + percent} * least({a}.n - {a}.pos, {b}.n - {b}.pos) >= {need} and 100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)")


def _alike(pairs: DataFrame, surveyed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes whose parity bitmaps differ no more than those of sets that reach the threshold may.

    The wider bitmap is folded to the width of the other. Each bit that differs stands for a token in one set only.
    """
    involved = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct().join(classes, "class")
    bits = surveyed.select("id", "class", "n", "parity").join(involved, ["id", "class"]).dropDuplicates(["class"])
    both = pairs.join(bits.select(F.col("class").alias("a"), F.col("n").alias("n"), F.col("parity").alias("x")), "a")
    both = both.join(bits.select(F.col("class").alias("b"), F.col("n").alias("m"), F.col("parity").alias("y")), "b")
    width = "least(size(x), size(y))"
    folded = lambda c: f"aggregate(sequence(i, size({c}) - 1, {width}), 0L, (bits, j) -> bits ^ {c}[j])"
    apart = f"aggregate(sequence(0, {width} - 1), 0L, (sum, i) -> sum + bit_count({folded('x')} ^ {folded('y')}))"
    return both.where(F.expr(f"{100 + percent} * {apart} <= {100 - percent} * (n + m)")).select("a", "b")


def _compare(pairs: DataFrame, classes: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs of classes that pass the other orders' filters and reach the threshold, as keys with their similarity (src, dst, jaccard)."""
    involved = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct().join(classes, "class")
    sets = materialize(_sets_of(docs, materialize(involved), key, text, words))
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("id").alias("src"), F.col("items").alias("x")), "a")
    both = both.join(sets.select(F.col("class").alias("b"), F.col("id").alias("dst"), F.col("items").alias("y")), "b")
    first = {c: F.expr(f"cast(size({c}) - ({percent} * size({c}) + 99) div 100 + 1 as int)") for c in "xy"}
    forward = F.arrays_overlap(*(F.slice(c, 1, p) for c, p in first.items()))
    backward = F.arrays_overlap(*(F.slice(c, -p, p) for c, p in first.items()))
    both = both.where(forward & backward).select("src", "dst", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
    enough = (100 + percent) * F.col("shared") >= percent * F.col("sizes")
    return materialize(both.where(enough).select("src", "dst", F.expr("shared / (sizes - shared)").alias("jaccard")))


def components_of(links: DataFrame) -> DataFrame:
    """(id, component) for the keys that have links."""
    return connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), links)


def links_between(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Texts (id, class, n), classes with the smallest key of each (class, id), and links (src, dst, jaccard) between such keys.

    The links connect what is to be connected, not all pairs that reach the threshold.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    surveyed = materialize(docs.select(key, text).mapInArrow(partial(_survey, words=words), f"id {kind}, class long, n long, parity array<long>, slice int, counts binary"))
    texts = surveyed.where("slice is null").select("id", "class", "n")
    classes = texts.where("n > 0 and id is not null").groupBy("class").agg(F.min("id").alias("id"))
    common = docs.sparkSession.sparkContext.broadcast(_commonness(surveyed))

    fronts = map_blocks(docs.where(F.col(key).isNotNull()), key, text, "class long, n long, tokens array<long>", partial(_prefixes, words=words, percent=percent, common=common, seen=set()))
    index = fronts.select("class", "n", F.posexplode("tokens").alias("pos", "token"))
    index = index.select("token", "class", F.expr("n << 32 | pos").alias("place")).repartition("token")  # three numbers a row to move
    index = index.select("token", "class", F.expr("place >> 32").alias("n"), F.expr("place & 4294967295").alias("pos"))
    entry, order = F.struct("class", "n", "pos"), Window.partitionBy("token").orderBy("pos", "class")
    index = index.select("token", entry.alias("a"), F.first(entry).over(order).alias("b"))
    index = materialize(index.where("a.class != b.class").distinct())

    front = index.where(_possible("a", "b", percent)).groupBy(F.col("a.class").alias("a")).agg(F.min(F.struct("b.pos", "b.class"))["class"].alias("b"))
    compare = lambda pairs: _compare(materialize(_alike(materialize(pairs), surveyed, classes, percent)), classes, docs, key, text, words, percent)
    links = compare(front)
    joined = classes.join(components_of(links), "id", "left").select("class", F.coalesce("component", "id").alias("component"))

    entries = index.select("token", "a").union(index.select("token", F.col("b").alias("a"))).distinct()
    placed = materialize(entries.withColumn("class", F.col("a.class")).join(joined, "class").select("token", "a", "component"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    placed = placed.join(mixed, "token")
    other = placed.select("token", F.col("a").alias("b"), F.col("component").alias("other"))
    rest = placed.join(other, "token").where(F.col("component") < F.col("other")).where(_possible("a", "b", percent))
    links = links.union(compare(rest.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()))
    return texts, classes, links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every row of `docs`.

    A text's set holds its distinct n-grams of `words` words (A-Z in lower case), or its whole
    word sequence if that is shorter. Two texts are linked when their sets' Jaccard similarity is
    `percent` hundredths or more; a component's id is the smallest key that links reach. Texts
    without words, null ones included, have an empty set and stand alone. Keys are whole numbers;
    a repeated row gives a repeated result.
    """
    texts, classes, links = links_between(docs, key, text, words, percent)
    found = components_of(links)

    named = classes.join(found, "id", "left").select("class", F.coalesce("component", "id").alias("component"))
    named = texts.join(named.withColumn("some", F.lit(True)), (texts["class"] == named["class"]) & (texts["n"] > 0), "left")
    return named.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _sets_of(docs: DataFrame, involved: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(class, id, items) for the involved classes, made from the text of each class's first document.

    A bitmap of fixed size over the keys' hashes spares most other texts the way to the join.
    """
    number = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << FILTER_BITS))
    parts = involved.select(number("id").alias("number")).groupBy(F.expr("number div 32768").alias("part")).agg(F.bitmap_construct_agg(F.expr("number % 32768")).alias("bits"))
    wanted = np.zeros((1 << FILTER_BITS >> 15, 1 << 15), bool)
    for part, bits in parts.collect():
        wanted[part] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    sent = docs.sparkSession.sparkContext.broadcast(wanted.ravel())
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"), number(key).alias("number"))
    sets = map_blocks(rows, "id", "text", "class long, items array<long>", partial(_members, words=words, wanted=sent), ("number",))
    return sets.where(F.size("items") > 0).join(involved, ["id", "class"]).dropDuplicates(["class"]).select("class", "id", "items")
