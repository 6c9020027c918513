"""Merkle manifest of a table: one root that vouches for every row, and a short proof for each.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a tree above them.
Two neighbours become one node, so a tree over n leaves has about log2(n) levels. Only every few
levels are stored. A proof needs the levels between as well: they are computed again from the
stored nodes below, one small subtree at a time, and dropped once the siblings are read off.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.materialize import materialize

#: Levels from one stored level to the next; a stored row holds the 2 ** SPAN nodes of one subtree.
SPAN = 6


class Trees(NamedTuple):
    """`stored`: (tree, height, block, members) of every SPAN-th level, leaves first; `roots`: (tree, root)."""

    stored: list[DataFrame]
    roots: DataFrame


class Manifest(NamedTuple):
    groups: Trees
    top: Trees
    root: str | None


def leaf(*values: Column) -> Column:
    """SHA-256 of values that can't be mistaken for others: each as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place in its tree and the tree's height.

    The rows are dealt by ranges of the order, so a tree of any size spreads over many tasks.
    """
    sort = ["tree", *order, "node"]
    ranged = materialize(rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_id", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_task", F.shiftright("_id", 33))
    runs = ranged.groupBy("tree", "_task").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))  # one for each task and tree in it
    before = Window.partitionBy("tree").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(Window.partitionBy("tree"))
    runs = runs.select("tree", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.when(total > 1, F.length(F.bin(total - 1))).otherwise(0).alias("height"))
    return ranged.join(runs, ["tree", "_task"]).withColumn("place", F.col("_id") + F.col("_shift")).drop("_id", "_task", "_shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """The nodes of each aligned subtree in one row, in order."""
    rest = [c for c in nodes.columns if c not in ("tree", "height", "place")]
    block = F.shiftright("place", SPAN).alias("block")
    return materialize(nodes.groupBy("tree", "height", block).agg(F.array_sort(F.collect_list(F.struct("place", *rest))).alias("members")))


def _levels(stored: int) -> str:
    """SQL: all levels of a subtree from its stored nodes up to its top; none above the tree's root."""
    pair = "sha2(concat(level[2 * i], coalesce(get(level, 2 * i + 1), '')), 256)"
    above = f"transform(array(element_at(levels, -1)), level -> transform(sequence(0, (size(level) - 1) div 2), i -> {pair}))"
    steps = f"slice(sequence(1, {SPAN}), 1, greatest(0, least({SPAN}, height - {stored * SPAN})))"
    return f"aggregate({steps}, array(members.node), (levels, step) -> concat(levels, {above}))"


def grow(rows: DataFrame, order: list[str]) -> Trees:
    """One tree for each value of `tree` over the hashes `node`; other columns stay with their leaf."""
    stored = [_blocks(_numbered(rows, order))]
    tallest = stored[0].agg(F.max("height")).first()[0] or 0
    for at in range(max(1, -(-tallest // SPAN))):
        tops = stored[at].select("tree", "height", F.col("block").alias("place"), F.expr(f"element_at({_levels(at)}, -1)[0]").alias("node"))
        if (at + 1) * SPAN < tallest:
            stored.append(_blocks(tops))
    return Trees(stored, materialize(tops.select("tree", F.col("node").alias("root"))))


def _descend(trees: Trees, paths: DataFrame) -> DataFrame:
    """Every leaf with its siblings on the way up. `paths` has (tree, root, path) with what follows above each root."""
    paths = paths.withColumn("block", F.lit(0).cast("long"))
    for at, blocks in reversed([*enumerate(trees.stored)]):
        odd = "shiftright(i, l) % 2 = 1"
        sibling = f"if({odd}, struct(level[shiftright(i, l) - 1] as left, '' as right), struct('' as left, coalesce(get(level, shiftright(i, l) + 1), '') as right))"
        own = f"transform(slice(levels, 1, size(levels) - 1), (level, l) -> {sibling})"
        found = f"transform(array({_levels(at)}), levels -> transform(members, (leaf, i) -> struct(leaf, concat({own}, path) as path)))[0]"
        paths = blocks.join(paths, ["tree", "block"]).select("tree", "root", F.expr(f"inline({found})"))
        if at:
            paths = paths.select("tree", "root", "path", F.col("leaf.place").alias("block"))
    return paths


def build(leaves: DataFrame, group: str, order: list[str], node: str = "leaf") -> Manifest:
    """The manifest of a table of hashed rows.

    A group's leaves ascend by `order`, nulls first; rows equal there ascend by their hash, so
    repeated rows all count and the root doesn't depend on how the table is stored. Groups ascend
    by the bytes of their name, the null group first. Columns of `leaves` other than these travel
    with the rows to their proofs. An empty table has no root.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rest = [F.col(c).alias(f"own_{c}") for c in leaves.columns]
    groups = grow(leaves.select(name.alias("tree"), F.col(node).alias("node"), *rest), [f"own_{c}" for c in order])
    top = grow(groups.roots.select(F.lit("").alias("tree"), F.col("root").alias("node"), F.col("tree").alias("name")), ["name"])
    root = top.roots.first()
    return Manifest(groups, top, root[1] if root else None)


def proofs(manifest: Manifest) -> DataFrame:
    """The columns that the manifest was built from, with `subroot` and `path`: the siblings (left, right) from the leaf up to the root."""
    none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    above = _descend(manifest.top, manifest.top.roots.withColumn("path", none)).select(F.col("leaf.name").alias("tree"), F.col("leaf.node").alias("root"), "path")
    found = _descend(manifest.groups, above)
    columns = [c for c in found.schema["leaf"].dataType.names if c.startswith("own_")]
    return found.select(*(F.col(f"leaf.{c}").alias(c[4:]) for c in columns), F.col("root").alias("subroot"), "path")


def fold(node: str, path: str = "path") -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.expr(f"aggregate({path}, {node}, (node, s) -> sha2(concat(s.left, node, s.right), 256))")


def digest(path: str = "path") -> Column:
    """SHA-256 of a proof's siblings, from the leaf up."""
    return F.expr(f"sha2(array_join(transform({path}, s -> concat(s.left, s.right)), ''), 256)")
