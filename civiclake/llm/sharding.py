"""Shards for multidimensional file pruning: rows sorted along a Hilbert curve over their metadata.

Neighbours on the curve are neighbours in every dimension, so a run of it covers a narrow range
of each, and a reader with filters on any of them skips most files by their column statistics.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.ranking import number_rows, text_bytes

BITS = 4


def _steps(dimensions: int) -> tuple[list[int], int]:
    """One bit level of the curve: for each state and corner of the cube, the place of the corner and the next state.

    A state is the corner at which the curve enters a subcube and the axis along which it
    leaves. Entries hold place << bits | next state; the second value is `bits`.
    """
    n, mask = dimensions, (1 << dimensions) - 1
    turn = lambda x, by: (x << by % n | x >> (n - by % n)) & mask
    gray = lambda i: i ^ i >> 1
    place = {gray(i): i for i in range(1 << n)}
    trailing = lambda i: (~i & i + 1).bit_length() - 1
    bits = (n << n).bit_length()
    table = []
    for entry, axis, corner in product(range(1 << n), range(n), range(1 << n)):
        i = place[turn(corner ^ entry, n - (axis + 1) % n)]
        start = gray(2 * ((i - 1) // 2)) if i else 0
        along = 0 if i == 0 else trailing(i - 1 if i % 2 == 0 else i) % n
        table.append(i << bits | (entry ^ turn(start, axis + 1)) * n + (axis + along + 1) % n)
    return table, bits


def hilbert_index(levels: list[Column], bits: int = BITS) -> Column:
    """The place on the curve of a cell given by whole numbers of `bits` bits."""
    n = len(levels)
    table, state_bits = _steps(n)
    corners = F.array(*(sum((F.shiftright(x, b).bitwiseAND(1) * (1 << k) for k, x in enumerate(levels)), F.lit(0)) for b in reversed(range(bits))))
    state = F.lit((1 << state_bits) - 1)

    def step(seen: Column, corner: Column) -> Column:
        found = F.get(F.array(*map(F.lit, table)), (seen.bitwiseAND(state) * (1 << n) + corner).cast("int"))
        return F.shiftleft(F.shiftright(seen, state_bits), state_bits + n) + found

    return F.shiftright(F.aggregate(corners, F.lit(0).cast("long"), lambda seen, corner: step(seen, corner).cast("long")), state_bits)


def _codes(rows: DataFrame, dimensions: list[str]) -> dict[str, Column]:
    """Numbers in the order of each dimension's values: numbers as they are, texts by the seven bytes behind their common start."""
    texts = [c for c in dimensions if dict(rows.dtypes)[c] == "string"]
    ends = rows.agg(*(f(c).alias(f"{c}{i}") for c in texts for i, f in enumerate((F.min, F.max)))).first() if texts else None
    codes = {c: F.col(c).cast("double") for c in dimensions}
    for c in texts:
        low, high = ((ends[f"{c}{i}"] or "").encode() for i in (0, 1))
        common = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        codes[c] = F.conv(F.rpad(F.hex(F.substring(F.col(c).cast("binary"), common + 1, 7)), 14, "0"), 16, 10).cast("double")
    return {c: F.coalesce(x, F.lit(-1.0)) for c, x in codes.items()}


def assign_shards(docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = ("lang", "source", "size"), key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, cell, shard, slot) for every row: shards are equal runs of the curve.

    Each dimension is cut at its quantiles over all rows. `size` stands for the text's bytes plus
    16. Row counts of the shards differ by one at most; `slot` counts the rows of a shard from 0.
    Nulls come first in a dimension; repeated rows are all placed.
    """
    own = {"size": text_bytes(text) + 16}
    rows = docs.select(F.col(key).alias("_key"), *(own.get(c, F.col(c)).alias(c) for c in {*dimensions, "size"}), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"))
    codes = _codes(rows, list(dimensions))
    cuts = rows.agg(*(F.percentile_approx(x, [i / (1 << BITS) for i in range(1, 1 << BITS)], 1000).alias(c) for c, x in codes.items())).first()
    level = {c: sum(((x > F.lit(cut)).cast("int") for cut in sorted(set(cuts[c] or []))), F.lit(0)) for c, x in codes.items()}
    rows = rows.select("_key", "size", "text_crc32", *(x.alias(f"_{i}") for i, x in enumerate(level.values())))
    axes = [f"_{i}" for i in range(len(dimensions))]
    cells = rows.groupBy(*axes).agg(F.count("*").alias("_n")).withColumn("cell", hilbert_index([F.col(c) for c in axes]))
    along = Window.orderBy("cell")  # over the cells, whose number is fixed
    cells = cells.select(*axes, "cell", (F.sum("_n").over(along) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_total"))
    placed = number_rows(rows, axes, ["_key", "size", "text_crc32"]).join(F.broadcast(cells), axes)
    place, total = F.col("_before") + F.col("rank"), F.col("_total")
    placed = placed.withColumn("_place", place).withColumn("shard", F.expr(f"_place * {shards} div _total").cast("int"))
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return placed.select(F.col("_key").alias(key), "size", "text_crc32", "cell", "shard", (F.col("_place") - first).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Writes the documents to one folder for each shard, in the order of the curve; keys must be unique."""
    rows = docs.join(placed.select(key, F.col("shard").alias("_shard"), F.col("slot").alias("_slot")), key)
    rows = rows.repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot").drop("_slot")
    rows.withColumnRenamed("_shard", "shard").write.partitionBy("shard").parquet(path)
