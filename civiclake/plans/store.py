"""Materialized layers keyed by the state of their input files.

A layer (the city match table) is written once under the workspace, in a folder named after a
fingerprint of its input files (path, size and modification time of every file), and read back
by every report built on it.
When an input file changes, the fingerprint changes and the layer is rebuilt in full. A
write that stops before Spark's ``_SUCCESS`` marker is simply redone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from civiclake.session import workspace
from civiclake.sources.tables import path_exists


@lru_cache(1)
def code_fingerprint() -> str:
    """Hash of the package's code: a layer built by other rules is built again."""
    files = sorted(Path(__file__).parents[1].rglob("*.py"))
    return hashlib.sha256(b"".join(f.read_bytes() for f in files)).hexdigest()[:12]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of (path, size, modification time) of every file under ``paths``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        it = fs.listFiles(hp, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:24]


def materialized(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The layer ``name`` for the current state of ``inputs``, built on first use.

    The folder also carries a hash of the package's code, so changed rules rebuild their layers.
    """
    path = workspace(spark, "layers", name, f"{code_fingerprint()}-{input_fingerprint(spark, inputs)}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
