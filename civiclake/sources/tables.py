"""Table scans and table writes.

Input tables are Parquet datasets named ``<base>/<name>.parquet``. The lake's own layers are
catalog tables. Writes replace a whole table, as every layer is rebuilt in full; a replacement is
staged in a new folder and only then published, so readers never see a half-written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.session import fresh_workspace


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the Parquet dataset ``name`` under ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def table_or_empty(spark: SparkSession, name: str, schema: str | StructType) -> DataFrame:
    """The catalog table ``name``, or no rows with ``schema`` when no run has created it yet."""
    return spark.table(name) if spark.catalog.tableExists(name) else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the content of the catalog table ``name`` and return it as stored.

    The rows are written to a new folder first; the table is pointed there only when they are
    complete, so a failed write leaves the old table as it was, and queries that already read
    the old one can finish. Old folders stay until the workspace is cleaned up. A managed table
    of that name wasn't made here and isn't touched.
    """
    spark = df.sparkSession
    path = fresh_workspace(spark, "tables", name)
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    quoted, location = ".".join(f"`{part}`" for part in name.split(".")), path.replace("\\", "\\\\").replace("'", "\\'")
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table and can't be replaced")
    if exists and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:  # other columns than before need another entry; its files stay
        spark.sql(f"DROP TABLE IF EXISTS {quoted}")
        spark.catalog.createTable(name, path, "parquet", stored.schema)
    return stored


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
