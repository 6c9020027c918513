"""Landing runs with their side effects: storing files and advancing the ingestion state.

The landing store is a Parquet table of whole files (path, dataset, file_name, modified_at,
size_bytes, content) and the ingestion state a Parquet table (dataset, url, last_modified).
Each run writes the files it landed under ``<root>/files/<batch>``, a list of every current
path with its batch under ``<root>/store/<run>`` and the next state under
``<root>/state/<run>``, so its cost follows what changed. The first run also takes in the
files that were there before. A run is then published by writing a pointer file
``<root>/_published/<run>.json`` (to a temporary name, then renamed). Run names start
with the run time, and readers follow the newest pointer, so a run that stops before
publishing leaves the previous store and state in force, and running again from them
gives the same files and state. Nothing is ever deleted.

The same files also lie one by one at ``<root>/landed/dataset/file_name``, for tools that read a
folder. Each is replaced as a whole, so a reader finds the old or the new file, never a part.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.materialize import materialize
from civiclake.plans import portal
from civiclake.sources.files import write_files

STATE_COLUMNS = ["dataset", "url", "last_modified"]
STORE_COLUMNS = ["path", "dataset", "file_name", "modified_at", "size_bytes", "content"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_pointer(spark: SparkSession, root: str) -> dict | None:
    """The newest published run of ``root``: {"run", "store", "state"}, or None."""
    fs, folder = _fs(spark, f"{root}/_published")
    if not fs.exists(folder):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(folder) if st.getPath().getName().endswith(".json")
    )
    if not names:
        return None
    _, p = _fs(spark, f"{root}/_published/{names[-1]}")
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return json.loads(reader.readLine())
    finally:
        stream.close()


def write_pointer(spark: SparkSession, root: str, pointer: dict) -> None:
    """Publish a run: write its pointer under a temporary name, then rename it into place."""
    fs, final = _fs(spark, f"{root}/_published/{pointer['run']}.json")
    _, tmp = _fs(spark, f"{root}/_published/.{pointer['run']}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(pointer).encode("utf-8")))
    finally:
        out.close()
    fs.rename(tmp, final)


def run_landing(
    spark: SparkSession,
    root: str,
    manifests: DataFrame,
    fetches: DataFrame,
    initial_store: DataFrame,
    initial_state: DataFrame,
    run_at: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """One incremental landing run over every dataset; returns the run's receipts.

    Due resources are those new, restamped or missing from the store; each takes its
    latest reply. Landed payloads replace the file at dataset/landing_name (the highest
    manifest position wins when URLs share a name) and set the URL's state stamp; failed
    downloads leave file and stamp alone, so the next run retries them.
    """
    run_at = run_at or datetime.now(timezone.utc).replace(tzinfo=None)
    run_id = run_id or run_at.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    batch = f"{run_id}-{uuid.uuid4().hex[:8]}"
    published = read_pointer(spark, root)
    if published is None:
        store, state = initial_store.select("path", F.lit(batch).alias("batch")), initial_state.select(*STATE_COLUMNS)
    else:
        store, state = spark.read.parquet(published["store"]), spark.read.parquet(published["state"])
    current = portal.current_manifest_resources(manifests)
    receipts = portal.land_changed_resources(current, state, store.select("path"), fetches).transform(materialize)

    landed = receipts.where("landed")
    winners = landed.groupBy("dataset", "landing_name").agg(F.max(F.struct("pos", "content")).alias("w"))
    new_files = winners.select(
        F.concat_ws("/", "dataset", "landing_name").alias("path"),
        "dataset",
        F.col("landing_name").alias("file_name"),
        F.lit(run_at).cast("timestamp_ntz").alias("modified_at"),
        F.octet_length("w.content").cast("long").alias("size_bytes"),
        F.col("w.content").alias("content"),
    )
    new_paths = winners.select(F.concat_ws("/", "dataset", "landing_name").alias("path"))
    files = new_files.select(*(F.col(c).cast(initial_store.schema[c].dataType).alias(c) for c in STORE_COLUMNS))
    if published is None:
        files = files.unionByName(initial_store.select(*STORE_COLUMNS).join(new_paths, "path", "left_anti"))
    files.withColumn("batch", F.lit(batch)).write.parquet(f"{root}/files/{batch}")
    write_files(spark.read.parquet(f"{root}/files/{batch}").select("path", "content"), f"{root}/landed")
    store_path = f"{root}/store/{run_id}"
    kept = store.join(new_paths, "path", "left_anti").select("path", "batch")
    kept.unionByName(new_paths.withColumn("batch", F.lit(batch))).write.mode("overwrite").parquet(store_path)

    new_state = portal.upsert_landing_state(state, receipts).select(*STATE_COLUMNS)
    state_path = f"{root}/state/{run_id}"
    new_state.write.mode("overwrite").parquet(state_path)

    receipts_path = f"{root}/receipts/{run_id}"
    receipts.drop("content").withColumn("run", F.lit(run_id)).write.mode("overwrite").parquet(receipts_path)
    write_pointer(spark, root, {"run": run_id, "store": store_path, "state": state_path, "receipts": receipts_path})
    return spark.read.parquet(receipts_path)


def replay_with_commits(
    spark: SparkSession,
    root: str,
    manifests: DataFrame,
    fetches: DataFrame,
    initial_store: DataFrame,
    initial_state: DataFrame,
) -> DataFrame:
    """Replay every logged manifest fetch, in time order, as one published landing run.

    Each run sees only its own fetch's listing and the replies logged up to its fetch time,
    and is published before the next starts; run names sort in replay order, so after a
    stop the replay resumes at the first fetch not yet published. Returns the final state
    with the fetch id of the last run that landed each URL.
    """
    order = manifests.select("fetch_id", "fetched_at").orderBy("fetched_at", "fetch_id")
    done = read_pointer(spark, root)
    last_done = done["run"] if done else ""
    for row in order.toLocalIterator():
        run_id = f"{row.fetched_at.strftime('%Y%m%dT%H%M%S%f')}-{row.fetch_id:020d}"
        if run_id <= last_done:
            continue
        one = manifests.where(F.col("fetch_id") == row.fetch_id)
        replies = fetches.where(F.col("requested_at") <= F.lit(row.fetched_at))
        run_landing(spark, root, one, replies, initial_store, initial_state, row.fetched_at, run_id)
    if read_pointer(spark, root) is None:
        return initial_state.select(*STATE_COLUMNS).dropDuplicates(["url"]).withColumn(
            "last_landed_fetch_id", F.lit(None).cast("bigint")
        )
    state = published_state(spark, root)
    receipts = spark.read.parquet(f"{root}/receipts/*")
    last = (
        receipts.where("landed")
        .groupBy("url")
        .agg(F.max("run").alias("run"))
        .select("url", F.substring_index("run", "-", -1).cast("bigint").alias("last_landed_fetch_id"))
    )
    return state.join(last, "url", "left").select(*STATE_COLUMNS, "last_landed_fetch_id")


def published_store(spark: SparkSession, root: str) -> DataFrame:
    """The current files: of each path, the one from the batch that the newest published run lists."""
    ptr = read_pointer(spark, root)
    if ptr is None:
        raise FileNotFoundError(f"no landing run has been published under {root}")
    files = spark.read.parquet(f"{root}/files/*")
    return files.join(spark.read.parquet(ptr["store"]), ["path", "batch"], "left_semi").select(*STORE_COLUMNS)


def published_state(spark: SparkSession, root: str) -> DataFrame:
    ptr = read_pointer(spark, root)
    if ptr is None:
        raise FileNotFoundError(f"no landing run has been published under {root}")
    return spark.read.parquet(ptr["state"])
