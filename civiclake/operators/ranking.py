"""Gapless positions over all rows of a table in one global order, without putting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.materialize import materialize


def number_in_order(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... in ``order``; rows equal there are numbered in any order.

    The rows are dealt by ranges of the order and stored sorted. A row's position follows from its
    place in its task and the number of rows in the tasks before. They are stored once before that,
    as Spark reads them all to find the ranges and again to deal them out.
    """
    sorted_rows = materialize(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(sorted_rows.select(F.struct(*rows.columns).alias("row"), F.monotonically_increasing_id().alias("id")))
    placed = placed.withColumn("task", F.shiftright("id", 33))
    tasks = placed.groupBy("task").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each task
    starts = tasks.select("task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(F.broadcast(starts), "task").select("row.*", (F.col("id") + F.col("shift")).alias(name))
