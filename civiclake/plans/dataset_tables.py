"""One typed catalog table for each dataset, whatever columns its landed CSV files have."""

from __future__ import annotations

import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import md5

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civiclake.functions.parse import parse_date_strict
from civiclake.operators.materialize import materialize
from civiclake.plans.datasets import column_profiles, data_lines, readable
from civiclake.session import fresh_workspace
from civiclake.sources.landed_csv import fields_of
from civiclake.sources.tables import replace_table

FIELDS = "dataset string, path string, line_no bigint, column_name string, type string, value string"
MOST_DIGITS = 38  # of Spark's decimal type
AT_ONCE = 8  # datasets that are loaded side by side


def table_name(dataset: str) -> str:
    """`dataset_` and the slug; other characters than those of a slug give way to a checksum, so names stay apart."""
    plain = re.sub(r"[^a-z0-9]", "_", dataset.lower())
    return f"dataset_{plain}" if re.fullmatch("[a-z0-9-]+", dataset) else f"dataset_{plain}_{zlib.crc32(dataset.encode()):08x}"


def stored_names(names: list[str]) -> dict[str, str]:
    """Each header name's column: the name itself, with underscores where it is empty or differs from another by case only."""
    found, taken = {}, {"path", "line_no"}
    for name in sorted(names):
        column = name or "_"
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        found[name] = column
    return found


def plain_number(text: Column) -> Column:
    """A number's text with a point, without zeros that end its fraction."""
    text = F.regexp_replace(F.replace(text, F.lit(","), F.lit(".")), r"(\.[0-9]*?)0+\z", "$1")
    text = F.regexp_replace(text, r"\.\z", "")
    return F.when(text == "-0", "0").otherwise(text)


def _typed(value: Column, column: Row) -> Column:
    if column.type == "integer":
        return value.cast("bigint")
    if column.type == "date":
        return parse_date_strict(value)
    if column.type == "decimal":
        digits = column.whole + column.fraction
        return F.replace(value, F.lit(","), F.lit(".")).cast(f"decimal({digits},{column.fraction})") if digits <= MOST_DIGITS else plain_number(value)
    return value


def _shown(stored: Column, column: Row) -> Column:
    text = stored.cast("string")
    return plain_number(text) if column.type == "decimal" else text


def _load(lines: DataFrame, dataset: str, columns: list[Row], out: str) -> None:
    """Replaces the dataset's table; writes its fields, as the table holds them, to the folder ``out``."""
    names = stored_names([c.column_name for c in columns])
    place = lambda c: F.nullif(F.array_position("header", F.lit(c.column_name)), F.lit(0)).cast("int")
    rows = lines.withColumn("fields", fields_of(F.col("line")))
    rows = rows.select("path", "line_no", *(_typed(F.try_element_at("fields", place(c)), c).alias(names[c.column_name]) for c in columns))
    table = replace_table(rows, table_name(dataset))
    fields = [
        F.struct(F.lit(c.column_name).alias("column_name"), F.lit(c.type).alias("type"), _shown(F.col(f"`{names[c.column_name].replace('`', '``')}`"), c).alias("value"))
        for c in columns
    ]
    table.select(F.lit(dataset).alias("dataset"), "path", "line_no", F.inline(F.array(*fields))).where("value is not null").write.parquet(out)


def load_dataset_tables(repaired: DataFrame) -> DataFrame:
    """Writes every dataset's table and returns all their fields: (dataset, path, line_no, column_name, type, value).

    A table has `path`, `line_no` and one column per header name, of the type that fits all its
    values. Decimals are as wide as their longest values; beyond 38 digits they are kept as text, so
    none is rounded. Lines are stored by dataset first, so each load reads its own only, and several
    datasets load at a time. A dataset that can't be loaded keeps its old table and doesn't stop the others;
    the error is raised when they are done.
    """
    spark = repaired.sparkSession
    repaired = materialize(repaired)
    columns: dict[str, list[Row]] = {}
    for column in column_profiles(repaired).orderBy("dataset", "column_name").collect():  # one row per column, not per value
        columns.setdefault(column.dataset, []).append(column)
    root = fresh_workspace(spark, "datasets")
    lines = data_lines(readable(repaired)).withColumn("folder", F.md5(F.col("dataset").cast("binary")))
    lines.hint("rebalance", "folder").write.partitionBy("folder").parquet(f"{root}/lines")
    stored = spark.read.schema(lines.schema).parquet(f"{root}/lines")

    def load(dataset: str) -> Exception | None:
        folder = md5(dataset.encode()).hexdigest()
        try:
            _load(stored.where(F.col("folder") == folder), dataset, columns[dataset], f"{root}/fields/{folder}")
        except Exception as error:
            error.add_note(f"dataset {dataset}")
            return error

    with ThreadPoolExecutor(AT_ONCE) as pool:
        errors = [e for e in pool.map(inheritable_thread_target(spark)(load), columns) if e]
    if errors:
        raise ExceptionGroup("some datasets keep their old tables", errors)
    if not columns:
        return spark.createDataFrame([], FIELDS)
    return spark.read.schema(FIELDS).parquet(f"{root}/fields/*")
