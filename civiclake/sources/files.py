"""Folder readers and writers: raw CSV folders, landed payload files, CSV exports."""

from __future__ import annotations

import hashlib
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from civiclake.operators.materialize import materialize

# Landed notification files: plain or gzip CSV.
CSV_FILES = "*.{csv,csv.gz}"


def csv_scan_inferred(spark: SparkSession, folder: str, sep: str = ";", glob: str = CSV_FILES) -> DataFrame:
    """Every CSV file of a folder with a header, types inferred, columns matched by header name.

    ``enforceSchema`` is off so a file whose header disagrees with the inferred schema fails
    instead of being read by position; stray files are skipped by the glob.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("sep", sep)
        .option("enforceSchema", False)
        .option("pathGlobFilter", glob)
        .csv(folder)
    )


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder as a table of whole files (path, dataset, file_name, modified_at,
    size_bytes, content), the shape the bronze parser reads. Files are taken two levels
    deep (dataset/file_name); Spark doesn't list empty ones."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    rel = F.regexp_extract("path", r"([^/]+/[^/]+)$", 1)
    return df.select(
        rel.alias("path"),
        F.substring_index(rel, "/", 1).alias("dataset"),
        F.substring_index(rel, "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def _write_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Writes each row's bytes under a temporary name, then renames the file into place."""
    store, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
    for batch in batches:
        sizes, digests = [], []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            parent, _, name = path.rpartition("/")
            data = content.as_py()
            if data is None or name in ("", ".", "..") or ".." in parent.split("/"):
                sizes.append(None)
                digests.append(None)
                continue
            staged = f"{root}/{parent}/.{uuid.uuid4().hex}.part"
            store.create_dir(f"{root}/{parent}", recursive=True)
            with store.open_output_stream(staged) as out:
                out.write(data)
            store.move(staged, f"{root}/{path}")
            sizes.append(len(data))
            digests.append(hashlib.md5(data).hexdigest())
        rest = batch.drop_columns(["content"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], names=[*rest.schema.names, "size_bytes", "content_md5"])


# Ship this module's code with the task functions, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``folder/path``, replacing an older file.

    Readers never see a partial file. ``folder`` is a path or URI of storage that every executor
    reaches. Returns the other columns with the ``size_bytes`` and ``content_md5`` of what was
    written, NULL for rows without content or with a path that names no file inside the folder.
    """
    rest = files.drop("content", "size_bytes", "content_md5")
    rows = files.select(*rest.columns, "content")
    schema = StructType([*rest.schema, StructField("size_bytes", LongType()), StructField("content_md5", StringType())])
    return materialize(rows.mapInArrow(lambda batches: _write_files(batches, folder), schema))


def land_files(payloads: DataFrame, folder: str) -> DataFrame:
    """Write each payload (url, dataset, landing_name, content) to ``folder/dataset/landing_name``.

    When several rows share a path the caller keeps one (see the landing run).
    Returns (url, path, size_bytes, content_md5).
    """
    return write_files(payloads.select("url", F.concat_ws("/", "dataset", "landing_name").alias("path"), "content"), folder)
