"""Replay of every logged manifest fetch as a landing run, in time order.

A URL's fate in a run depends only on its own state and on whether its landing path is
present, and a path is shared only by URLs of one dataset with the same landing name. So
the replay is computed per (dataset, landing name) group: the group's listings in fetch
order, each with the reply the run would have received (the URL's latest reply not after
the fetch time, an as-of join done with a per-URL window), run through the landing rules
in a small pandas state machine. Groups are independent, so Spark spreads them over the
cluster; a group holds one dataset's listings of one file name, however many rows the
whole feed has.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclake.functions.portal import landing_name
from civiclake.plans.portal import explode_manifest_resources, first_listing, state_by_url, stored_payload

RESULT_SCHEMA = "dataset string, url string, last_modified string, last_landed_fetch_id bigint"


def _run_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Landing rules over one (dataset, landing name) group, fetch by fetch."""
    state: dict[str, tuple[str, object]] = {}
    last_landed: dict[str, object] = {}
    initial = pdf[pdf["kind"] == 0]
    for r in initial.itertuples(index=False):
        state[r.url] = (r.dataset, r.last_modified)
    present = bool(pdf["present"].fillna(False).any())
    runs = pdf[pdf["kind"] == 1].sort_values(["fetched_at", "fetch_id", "pos"], kind="mergesort")
    for fetch_id, rows in runs.groupby(["fetched_at", "fetch_id"], sort=False):
        landed_any = False
        for r in rows.itertuples(index=False):
            stamp = None if pd.isna(r.last_modified) else r.last_modified
            known = r.url in state
            due = (not known) or (state[r.url][1] != stamp) or (not present)
            if due and bool(r.ok):
                state[r.url] = (r.dataset, stamp)
                last_landed[r.url] = fetch_id[1]
                landed_any = True
        present = present or landed_any
    out = [(ds, url, stamp, last_landed.get(url)) for url, (ds, stamp) in state.items()]
    return pd.DataFrame(out, columns=["dataset", "url", "last_modified", "last_landed_fetch_id"]).astype(
        {"last_landed_fetch_id": "Int64"}
    )


# Ship this module's code with the grouped function, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def replay_landing_runs(manifests: DataFrame, state: DataFrame, store_paths: DataFrame, fetches: DataFrame) -> DataFrame:
    """Final ingestion state after replaying every fetch of every dataset as a landing run."""
    listed = first_listing(explode_manifest_resources(manifests), ["dataset", "fetch_id", "fetched_at"])
    ok = (F.col("status") == 200) & (F.octet_length("body") > 0)
    replies = fetches.select(
        "url",
        F.col("requested_at").alias("t"),
        F.lit(0).alias("order"),
        F.when(ok, stored_payload(F.col("url"), F.col("body")).isNotNull()).otherwise(F.lit(False)).alias("reply_ok"),
    )
    events = replies.unionByName(
        listed.select("url", F.col("fetched_at").alias("t"), F.lit(1).alias("order"), F.lit(None).cast("boolean").alias("reply_ok"))
        .distinct()
    )
    w = Window.partitionBy("url").orderBy("t", "order").rowsBetween(Window.unboundedPreceding, 0)
    asof = events.withColumn("ok", F.last("reply_ok", ignorenulls=True).over(w)).where(F.col("order") == 1)
    runs = listed.join(asof.select("url", F.col("t").alias("fetched_at"), "ok"), ["url", "fetched_at"], "left")
    runs = runs.select(
        F.lit(1).alias("kind"), "dataset", "url", "last_modified", "fetch_id", "fetched_at", "pos",
        F.coalesce("ok", F.lit(False)).alias("ok"), F.lit(None).cast("boolean").alias("present"),
    )
    init = state_by_url(state).select(
        F.lit(0).alias("kind"), "dataset", "url", "last_modified", F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("boolean").alias("ok"), F.lit(None).cast("boolean").alias("present"),
    )
    rows = runs.unionByName(init).withColumn("landing_name", landing_name(F.col("url")))
    paths = store_paths.select(F.col("path").alias("_path"), F.lit(True).alias("_present")).distinct()
    rows = rows.withColumn("_path", F.concat_ws("/", "dataset", "landing_name")).join(paths, "_path", "left")
    rows = rows.withColumn("present", F.coalesce("_present", F.lit(False))).drop("_path", "_present")
    return rows.groupBy("dataset", "landing_name").applyInPandas(_run_group, RESULT_SCHEMA)
