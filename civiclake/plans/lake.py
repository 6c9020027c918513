"""Tables made from a landing folder, and a new lake from nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.materialize import materialize
from civiclake.plans import datasets, landing
from civiclake.sources.landed_csv import is_ignored_name, parse_notification_files
from civiclake.sources.tables import replace_table

NO_FILES = "path string, dataset string, file_name string, modified_at timestamp_ntz, size_bytes bigint, content binary"
NO_STATE = "dataset string, url string, last_modified string"


def load_bronze(raw_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replaces the bronze table and its quarantine of files; returns both."""
    rows, quarantined = parse_notification_files(raw_files)
    quarantined = replace_table(quarantined, "bronze_quarantine")
    return replace_table(rows, "bronze_notifications"), quarantined


def load_contracts(lines: DataFrame) -> DataFrame:
    """Replaces the contracts table and its quarantine of lines, from the stored `contract_lines`."""
    replace_table(datasets.unreadable_contract_lines(lines), "contracts_quarantine")
    return replace_table(datasets.contracts(lines), "contracts")


def start_lake(spark: SparkSession, root: str, manifests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Lands every listed resource under `root` and creates the state, bronze and contracts tables.

    One row per landed file: path, url, last_modified, content_md5, notification_rows and
    contract_lines (NULL where the file isn't of that kind). Downloads that fail are listed in the
    table `failed_downloads`; another run with the same `root` fetches only those and what the
    portal has changed since.
    """
    receipts = landing.run_landing(spark, root, manifests, fetches, spark.createDataFrame([], NO_FILES), spark.createDataFrame([], NO_STATE))
    replace_table(receipts.where("not landed").select("dataset", "url", "last_modified", "status"), "failed_downloads")
    replace_table(landing.published_state(spark, root), "landing_state")
    store = landing.published_store(spark, root)
    bronze, quarantined = load_bronze(store)
    repaired = materialize(datasets.repaired_files(store))
    lines = materialize(datasets.contract_lines(repaired))
    load_contracts(lines)

    landed = spark.read.parquet(f"{root}/receipts/*").where("landed").withColumn("path", F.concat_ws("/", "dataset", "landing_name"))
    files = landed.groupBy("path").agg(F.max(F.struct("run", "pos", "url", "last_modified", "content_md5")).alias("file"))
    path = F.concat_ws("/", "dataset", "file_name").alias("path")
    notification_files = store.where(~is_ignored_name(F.col("file_name"))).select("path").join(quarantined.select(path), "path", "left_anti")
    kinds = [
        (notification_files, bronze.select(path), "notification_rows"),
        (datasets.contract_files(repaired).select("path"), lines.where("reason is null").select("path"), "contract_lines"),
    ]
    for of_kind, rows, name in kinds:
        counts = rows.groupBy("path").agg(F.count("*").alias("n"))
        files = files.join(of_kind.join(counts, "path", "left").select("path", F.coalesce("n", F.lit(0)).alias(name)), "path", "left")
    return files.select("path", "file.url", "file.last_modified", "file.content_md5", "notification_rows", "contract_lines")
