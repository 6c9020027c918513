"""Notification CSV files from the landing store, parsed in Spark.

The landing store is a table of whole files: (dataset, file_name, content binary, ...), as
listed from the landing folder (``spark.read.format("binaryFile")`` gives the same shape).
Files are ';' separated with a header line, UTF-8 or Latin-1, LF or CRLF, possibly with
extra or reordered columns and quoted fields holding ';'.

Decoding keeps every byte sequence that is valid UTF-8 and turns invalid bytes into
U+FFFD; a leading byte-order mark is dropped. Fields are matched to columns by header
name, so column order may vary and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import vocabulary as V

HEADER_NAMES = [f.upper() for f in V.NOTICE_FIELDS]

# Stands for a separator while a line is split: a code point that no text may interchange.
_SEPARATOR = "\uFDD0"


def is_ignored_name(file_name: Column) -> Column:
    """Stray files: names starting with '_' or '.'."""
    return file_name.startswith("_") | file_name.startswith(".")


def decoded_text(content: Column) -> Column:
    """UTF-8 text of a payload, invalid bytes replaced by U+FFFD, leading BOM dropped."""
    return F.regexp_replace(F.make_valid_utf8(content.cast("string")), "^﻿", "")


def lines_of(text: Column) -> Column:
    """Lines without their ends; one carriage return before a line feed belongs to the end."""
    return F.transform(F.split(text, "\n"), lambda ln: F.regexp_replace(ln, r"\r\z", ""))


def fields_of(line: Column) -> Column:
    """Fields of a line: ';' separates outside double quotes, which are removed; empty ones are NULL.

    Between quotes the pieces of a line alternate: the first, third, ... are outside. A quote
    that is never closed reaches to the end of the line.
    """
    outside = lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ";", _SEPARATOR)).otherwise(piece)
    fields = F.split(F.array_join(F.transform(F.split(line, '"'), outside), ""), _SEPARATOR)
    return F.transform(fields, lambda x: F.nullif(x, F.lit("")))


def header_of(text: Column) -> Column:
    """First line split on ';' (NULL for empty text)."""
    first = F.element_at(lines_of(text), 1)
    return F.when(F.length(text) > 0, F.split(first, ";"))


def has_notification_header(header: Column) -> Column:
    return F.coalesce(
        F.forall(F.array(*[F.lit(n) for n in HEADER_NAMES]), lambda n: F.array_contains(header, n)), F.lit(False)
    )


def _files(raw_files: DataFrame) -> DataFrame:
    f = raw_files.where(~is_ignored_name(F.col("file_name")))
    f = f.select("dataset", "file_name", decoded_text(F.col("content")).alias("text"))
    return f.withColumn("header", header_of(F.col("text")))


def parse_notification_files(raw_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, quarantined files) of a set of landed files.

    Bronze columns: the 16 notification fields (string; empty or absent fields NULL), then
    dataset, file_name and line_no (1-based number of the data line). Quarantine columns:
    dataset, file_name, reason.
    """
    files = _files(raw_files)
    good = files.where(has_notification_header(F.col("header")))
    bad = files.where(~has_notification_header(F.col("header"))).select(
        "dataset",
        "file_name",
        F.when(F.col("header").isNull(), "empty_file").otherwise("no_notification_header").alias("reason"),
    )
    data = F.filter(lines_of(F.col("text")), lambda line, i: (i > 0) & (F.length(line) > 0))
    lines = good.select("dataset", "file_name", "header", F.posexplode(data).alias("pos", "line"))
    lines = lines.withColumn("fields", fields_of(F.col("line")))
    cols = [
        F.try_element_at("fields", F.array_position("header", F.lit(name)).cast("int")).alias(field)
        for name, field in zip(HEADER_NAMES, V.NOTICE_FIELDS)
    ]
    rows = lines.select(*cols, "dataset", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"))
    return rows, bad


def load_bronze_notifications(raw_files: DataFrame) -> DataFrame:
    """Bronze rows of every landed notification file (see :func:`parse_notification_files`)."""
    return parse_notification_files(raw_files)[0]


def raw_header_report(raw_files: DataFrame) -> DataFrame:
    """Schema-drift check of landed files against the notification header."""
    f = raw_files.where(~is_ignored_name(F.col("file_name")))
    raw = F.col("content").cast("string")
    text = decoded_text(F.col("content"))
    names = F.array(*[F.lit(n) for n in HEADER_NAMES])
    h = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    out = f.select(
        "dataset",
        "file_name",
        (F.substring("content", 1, 2) == F.lit(bytes([0x1F, 0x8B]))).alias("is_gzip"),
        F.is_valid_utf8(raw).alias("valid_utf8"),
        header_of(text).alias("header"),
    )
    return out.select(
        "dataset", "file_name", "is_gzip", "valid_utf8", "header",
        F.filter(names, lambda n: ~F.array_contains(h, n)).alias("missing"),
        F.filter(h, lambda x: ~F.array_contains(names, x)).alias("extra"),
        (F.filter(h, lambda x: F.array_contains(names, x)) == F.filter(names, lambda n: F.array_contains(h, n))).alias("same_order"),
    )
