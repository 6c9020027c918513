"""Rows that may share their key with another row, found without moving the keys themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.materialize import materialize

#: Slots of the table of repeated keys; it takes a million rows at most, whatever the input.
SLOTS = 1 << 26


def repeat_flags(rows: DataFrame, keys: list[str], slots: int = SLOTS) -> tuple[DataFrame, Column]:
    """``rows`` with two helper columns, and the test on them that a row may repeat the ``keys`` of another.

    Only a 64-bit hash of each row's keys is moved and counted. Hashes that occur more than once mark
    their slot in a small table of bits, which every task reads. Rows that fail the test surely have keys
    of their own; those that pass it still have to be compared, as different keys may share a slot.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots))
    counted = rows.groupBy(F.xxhash64(*keys).alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = counted.select(F.pmod("hash", F.lit(slots)).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))
    words = materialize(marks.groupBy(F.shiftright("slot", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    flagged = rows.withColumn("_slot", slot).join(F.broadcast(words), F.shiftright("_slot", 6) == F.col("_word"), "left").drop("_word")
    return flagged, F.coalesce(F.getbit("_bits", F.col("_slot").bitwiseAND(63).cast("int")) == 1, F.lit(False))


def possible_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """All rows whose ``keys`` (NULL equal to NULL) occur more than once, and few others."""
    flagged, repeated = repeat_flags(rows, keys)
    return flagged.where(repeated).select(*rows.columns)
