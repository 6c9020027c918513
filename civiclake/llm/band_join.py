"""Near copies among all documents: signature bands find candidates, exact Jaccard similarity decides.

Texts with the same set are one class. In every bucket of a band, each class is first compared
with the bucket's head: the class that meets the most others over all its bands, as the original of
many edited copies does. A bucket may also hold texts that only share a passage, or copies unlike its
head. Classes that meet in a bucket but end up in different groups therefore go through the n-gram
join, which finds the links among them without comparing all pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.frames import lists, map_blocks
from civiclake.llm.minhash import WORDS, band_keys, signature
from civiclake.llm.ngram_join import _alike, _class, _compare, _parity, _row_sets, components_of, links_between
from civiclake.llm.textarrays import Block
from civiclake.operators.materialize import materialize, materialize_last


def _measure(block: Block, rows_per_band: int, seen: set[int]) -> list:
    """Each text's class, set size, parity bits and band keys; no keys for a set that the task has `seen`."""
    sets, keys = [*_row_sets(block, WORDS)], []
    classes = [_class(x) for x in sets]
    for name, tokens in zip(classes, sets):
        keys.append(np.zeros(0, np.uint64) if name in seen else band_keys(signature(tokens)[None], rows_per_band)[0])
        seen.add(name)
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in keys])
    parity = pa.array([_parity(x) for x in sets], pa.list_(pa.int64()))
    return [pa.array(classes, pa.int64()), pa.array([len(x) for x in sets], pa.int64()), parity, *lists(rows, len(sets), np.concatenate(keys).view(np.int64))]


def _linked(docs: DataFrame, key: str, text: str, percent: int, rows_per_band: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Texts (id, class), classes with the group of each (class, id, component), and the verified links between classes."""
    known = docs.where(F.col(key).isNotNull())
    measured = map_blocks(known, key, text, "class long, n long, parity array<long>, bands array<long>", partial(_measure, rows_per_band=rows_per_band, seen=set()))
    texts = materialize(measured.withColumnRenamed(key, "id").where("n > 0"))
    classes = materialize(texts.groupBy("class").agg(F.min("id").alias("id")))

    index = texts.select("class", F.explode("bands").alias("band")).repartition("band")  # moved once for both uses
    shared = index.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("size")).where("low < high")
    index = materialize(index.join(shared.select("band", "size"), "band"))
    met = index.groupBy("class").agg(F.sum("size").alias("met"))
    heads = index.join(met, "class").groupBy("band").agg(F.max(F.struct("met", "class"))["class"].alias("head"))

    pairs = index.join(heads, "band").where("class != head").select(F.col("class").alias("a"), F.col("head").alias("b")).distinct()
    links = _compare(materialize(_alike(materialize(pairs), texts, classes, percent)), classes, docs, key, text, WORDS, percent)
    grouped = lambda: classes.join(components_of(links), "id", "left").select("class", "id", F.coalesce("component", "id").alias("component"))

    placed = index.select("band", "class").join(grouped(), "class")
    mixed = materialize(placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band"))
    apart = index.join(mixed, "band").select("class").distinct().join(classes, "class").select(F.col("id").alias(key))
    rest = materialize(docs.select(key, text).join(apart, key, "left_semi"))
    links = links.union(links_between(rest, key, text, WORDS, percent)[2])
    return texts.select("id", "class"), grouped(), links


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, rows_per_band: int = 4) -> DataFrame:
    """Verified pairs that connect every group of near copies: (key, near_key, jaccard), Jaccard computed exactly.

    Not all pairs of a group are given: a group of n equal texts has n - 1. Texts without words
    and null keys have no pairs.
    """
    texts, classes, links = _linked(docs, key, text, percent, rows_per_band)
    equal = texts.join(classes.select("class", F.col("id").alias("first")), "class").where("id != first").select("id", "first", F.lit(1.0).alias("jaccard"))
    return equal.union(links).distinct().toDF(key, f"near_{key}", "jaccard")


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, rows_per_band: int = 4) -> DataFrame:
    """(key, component_id) for the documents that are near copies of one with a smaller key, directly or through others.

    A component's id is its smallest key; documents that aren't listed are the first of their group or alone.
    Only this result stays in storage, not the signatures and sets that it comes from.
    """

    def groups() -> DataFrame:
        texts, classes, _ = _linked(docs, key, text, percent, rows_per_band)
        found = texts.join(classes.select("class", "component"), "class").where("component < id")
        return found.groupBy(F.col("id").alias(key)).agg(F.min("component").alias("component_id"))

    return materialize_last(groups)
