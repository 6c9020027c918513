"""Gapless numbers for the rows of groups of any size, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLITS = 64


def number_rows(rows: DataFrame, group: list[str], order: list[str], name: str = "rank", splits: int = SPLITS) -> DataFrame:
    """Adds `name`: 0, 1, 2, ... within each group.

    A group is dealt by the hash of the `order` columns into splits that are numbered apart, so
    a group that holds a third of all rows still spreads over many tasks. Only the number of
    rows in each split is gathered. Rows equal in all `order` columns are numbered in any order.
    """
    rows = rows.withColumn("_split", F.pmod(F.xxhash64(*order), F.lit(splits)))
    keys = [*group, "_split"]
    before = Window.partitionBy(*group).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    starts = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.join(starts, keys).withColumn(name, F.col("_start") + within - 1).drop("_split", "_start")


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text; none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
