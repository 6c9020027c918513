"""What a landing run changed in files that had landed before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.materialize import materialize
from civiclake.plans.datasets import data_lines, readable
from civiclake.sources.landed_csv import fields_of


def _named_values(header: str, fields: str) -> Column:
    """A line's non-empty values under their column names, in the order of the names."""
    value = lambda n: F.try_element_at(fields, F.array_position(header, n).cast("int"))
    named = F.transform(F.array_distinct(header), lambda n: F.struct(n.alias("column_name"), value(n).alias("value")))
    return F.array_sort(F.filter(named, lambda x: x["value"].isNotNull()))


def revised_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """(path, values, old_lines, new_lines): how often each distinct line stands in a file's two versions.

    ``old`` and ``new`` are repaired files. Lines with the same values under the same names are equal,
    whatever the order of the columns or the quoting.
    """
    def lines(files: DataFrame, before: int, after: int) -> DataFrame:
        rows = data_lines(readable(files)).withColumn("fields", fields_of(F.col("line")))
        return rows.select("path", _named_values("header", "fields").alias("values"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    both = lines(old, 1, 0).union(lines(new, 0, 1))
    return both.groupBy("path", "values").agg(F.sum("before").alias("old_lines"), F.sum("after").alias("new_lines"))


def changed_lines(lines: DataFrame) -> DataFrame:
    """The lines that a new version adds or drops, and how often."""
    more = F.col("new_lines") - F.col("old_lines")
    return lines.where(more != 0).select("path", "values", F.greatest(more, F.lit(0)).alias("added"), F.greatest(-more, F.lit(0)).alias("removed"))


def _columns(files: DataFrame, name: str) -> DataFrame:
    """Every file that decompresses, with its distinct column names; an empty file has none."""
    headers = readable(files).select("path", F.array_distinct("header").alias(name))
    all_files = files.where("encoding is not null").select("path").join(headers, "path", "left")
    return all_files.select("path", F.coalesce(name, F.array().cast("array<string>")).alias(name))


def file_revisions(old: DataFrame, new: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file with both versions readable: its lines before and after, and the columns that came and went."""
    kept = F.least("old_lines", "new_lines")
    totals = lines.groupBy("path").agg(F.sum("old_lines").alias("old_lines"), F.sum("new_lines").alias("new_lines"), F.sum(kept).alias("kept"))
    files = _columns(old, "before").join(_columns(new, "after"), "path").join(totals, "path", "left")
    files = files.fillna(0, ["old_lines", "new_lines", "kept"])
    only = lambda a, b: F.array_sort(F.array_except(a, b))
    return files.select(
        "path", "old_lines", "new_lines", "kept",
        (F.col("new_lines") - F.col("kept")).alias("added"),
        (F.col("old_lines") - F.col("kept")).alias("removed"),
        only("after", "before").alias("new_columns"),
        only("before", "after").alias("lost_columns"),
    )


def replaced_versions(before: DataFrame, after: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The files that a landing run replaced, as they were and as they are now."""
    landed = receipts.where("landed").select(F.concat_ws("/", "dataset", "landing_name").alias("path"))
    paths = materialize(before.select("path").join(landed, "path", "left_semi"))
    return tuple(files.join(paths, "path", "left_semi") for files in (before, after))
