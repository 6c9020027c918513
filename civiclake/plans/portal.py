"""Portal feed: manifests, resource changes, downloads and the ingestion state.

A landing run lists the resources of each dataset's latest manifest, selects the ones that
are new, restamped or missing from the landing store, takes each one's latest download
reply, stores the accepted payloads (gunzipped for '.gz' URLs) and advances the state.
Everything here is a DataFrame over the logged manifests and replies, so one run over all
datasets is a handful of joins; the side-effecting parts live in ``civiclake.plans.landing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclake.functions.portal import gunzip, is_gzip_url, is_json_document, landing_name, parse_manifest, parse_resource


def explode_manifest_resources(manifests: DataFrame) -> DataFrame:
    """One row per listed resource of every successful fetch (status 200, JSON body).

    Columns: fetch_id, dataset, fetched_at, pos (0-based array position), url,
    last_modified (text, NULL when missing). Entries without a url are skipped.
    """
    ok = manifests.where(F.col("status") == 200).select(
        "fetch_id", "dataset", "fetched_at", parse_manifest(F.col("body")).alias("m")
    )
    rows = ok.select("fetch_id", "dataset", "fetched_at", F.posexplode("m.result.resources").alias("pos", "entry"))
    rows = rows.withColumn("r", parse_resource(F.col("entry")))
    return rows.where(F.col("r.url").isNotNull()).select(
        "fetch_id", "dataset", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.col("r.url").alias("url"), F.col("r.last_modified").alias("last_modified"),
    )


def latest_fetches(manifests: DataFrame) -> DataFrame:
    """Each dataset's most recent fetch (latest fetched_at, then highest fetch_id): (dataset, fetch_id)."""
    g = manifests.groupBy("dataset").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("l"))
    return g.select("dataset", F.col("l.fetch_id").alias("fetch_id"))


def first_listing(listed: DataFrame, keys: list[str]) -> DataFrame:
    """Keep each URL once per ``keys`` group, at its first position."""
    g = listed.groupBy(*keys, "url").agg(F.min(F.struct("pos", "last_modified")).alias("f"))
    return g.select(*keys, "url", F.col("f.pos").alias("pos"), F.col("f.last_modified").alias("last_modified"))


def current_manifest_resources(manifests: DataFrame) -> DataFrame:
    """Distinct URLs listed by each dataset's most recent fetch, at their first position.

    A most recent fetch that failed lists nothing, even if earlier ones succeeded.
    """
    latest = latest_fetches(manifests)
    listed = explode_manifest_resources(manifests).join(latest, ["dataset", "fetch_id"], "left_semi")
    cur = first_listing(listed, ["dataset", "fetch_id"])
    return cur.select("dataset", "fetch_id", "pos", "url", "last_modified")


def state_by_url(state: DataFrame) -> DataFrame:
    """Ingestion state with one row per URL (the first by dataset name, should there be several)."""
    first = state.groupBy("url").agg(F.min(F.struct("dataset", "last_modified")).alias("s"))
    return first.select("s.dataset", "url", "s.last_modified")


def detect_resource_changes(current: DataFrame, state: DataFrame, store_paths: DataFrame) -> DataFrame:
    """Resources a run must download, with reason 'new', 'changed' or 'missing'.

    ``store_paths`` holds the paths ('dataset/file_name') present in the landing store.
    Stamps compare NULL-safe, and any difference (older included) is a change.
    """
    s = state_by_url(state).select("url", F.col("last_modified").alias("state_stamp"), F.lit(True).alias("known"))
    paths = store_paths.select(F.col("path").alias("_path"), F.lit(True).alias("present")).distinct()
    c = current.withColumn("landing_name", landing_name(F.col("url")))
    c = c.withColumn("_path", F.concat_ws("/", "dataset", "landing_name"))
    j = c.join(s, "url", "left").join(paths, "_path", "left")
    reason = (
        F.when(F.col("known").isNull(), "new")
        .when(~F.col("last_modified").eqNullSafe(F.col("state_stamp")), "changed")
        .when(F.col("present").isNull(), "missing")
    )
    out = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("dataset", "pos", "url", "last_modified", "landing_name", "reason")


def latest_replies(fetches: DataFrame) -> DataFrame:
    """Each URL's most recent download reply: (url, requested_at, status, body)."""
    g = fetches.groupBy("url").agg(F.max(F.struct("requested_at", "status", "body")).alias("r"))
    return g.select("url", F.col("r.requested_at").alias("requested_at"), F.col("r.status").alias("status"), F.col("r.body").alias("body"))


def stored_payload(url: F.Column, body: F.Column) -> F.Column:
    """Bytes to store: gunzipped for '.gz' URLs (NULL if that fails), else the body as is."""
    return F.when(is_gzip_url(url), gunzip(body)).otherwise(body)


def land_changed_resources(current: DataFrame, state: DataFrame, store_paths: DataFrame, fetches: DataFrame) -> DataFrame:
    """Receipts of one landing run: every due resource with its reply and whether it landed.

    Columns: dataset, pos, url, last_modified, landing_name, reason, status, landed,
    content_md5, plus ``content`` (the bytes to store, NULL unless landed).
    """
    due = detect_resource_changes(current, state, store_paths)
    replies = latest_replies(fetches)
    j = due.join(replies, "url", "left")
    accepted = (F.col("status") == 200) & (F.octet_length("body") > 0)
    j = j.withColumn("content", F.when(accepted, stored_payload(F.col("url"), F.col("body"))))
    j = j.withColumn("landed", F.coalesce(accepted & F.col("content").isNotNull(), F.lit(False)))
    return j.select(
        "dataset", "pos", "url", "last_modified", "landing_name", "reason", "status", "landed",
        F.when(F.col("landed"), F.md5("content")).alias("content_md5"),
        F.when(F.col("landed"), F.col("content")).alias("content"),
    )


def upsert_landing_state(state: DataFrame, receipts: DataFrame) -> DataFrame:
    """New ingestion state: landed URLs take the manifest stamp (updated true); every other
    state row stays as it was (updated false), including URLs no longer listed. A URL that
    several datasets list takes the first dataset by name."""
    landed = receipts.where("landed").groupBy("url").agg(F.min(F.struct("dataset", "last_modified")).alias("u"))
    updates = landed.select("u.dataset", "url", "u.last_modified", F.lit(True).alias("updated"))
    kept = state_by_url(state).join(updates.select("url"), "url", "left_anti").select(
        "dataset", "url", "last_modified", F.lit(False).alias("updated")
    )
    return kept.unionByName(updates)


def landing_file_names(manifests: DataFrame) -> DataFrame:
    """Each distinct listed URL's landing file name and whether its payload is gunzipped."""
    urls = explode_manifest_resources(manifests).select("url").distinct()
    return urls.select("url", landing_name(F.col("url")).alias("landing_name"), is_gzip_url(F.col("url")).alias("decompress"))


def split_fetch_replies(fetches: DataFrame) -> DataFrame:
    """Classify every reply: 'bad_status', 'empty_body' or 'accepted' (content is not inspected)."""
    reason = F.when(F.col("status") != 200, "bad_status").when(F.octet_length("body") == 0, "empty_body").otherwise("accepted")
    return fetches.select(
        "url", "requested_at", "status",
        F.octet_length("body").cast("long").alias("body_bytes"),
        (reason == "accepted").alias("accepted"),
        reason.alias("reason"),
    )


def gunzip_payloads(fetches: DataFrame) -> DataFrame:
    """Each URL's latest accepted reply prepared for storage: name, ok, stored size and MD5."""
    r = latest_replies(fetches).where((F.col("status") == 200) & (F.octet_length("body") > 0))
    r = r.withColumn("stored", stored_payload(F.col("url"), F.col("body")))
    return r.select(
        "url",
        landing_name(F.col("url")).alias("landing_name"),
        F.col("stored").isNotNull().alias("ok"),
        F.octet_length("stored").cast("long").alias("stored_bytes"),
        F.md5("stored").alias("content_md5"),
    )


def latest_stamp_per_url(manifests: DataFrame) -> DataFrame:
    """Per (dataset, url): first and last listing time, fetches listing it, latest stamp."""
    e = explode_manifest_resources(manifests)
    g = e.groupBy("dataset", "url").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("fetch_id").alias("fetches_listed"),
        F.max(F.struct("fetched_at", "fetch_id", (-F.col("pos")).alias("npos"), "last_modified")).alias("l"),
    )
    return g.select("dataset", "url", "first_seen", "last_seen", "fetches_listed", F.col("l.last_modified").alias("last_modified"))


def withdrawn_resources(manifests: DataFrame, state: DataFrame, store_paths: DataFrame) -> DataFrame:
    """State rows of datasets whose current fetch lists resources but no longer lists them."""
    cur = current_manifest_resources(manifests)
    live = cur.select("dataset").distinct()
    s = state_by_url(state).join(live, "dataset", "left_semi")
    gone = s.join(cur.select("dataset", "url"), ["dataset", "url"], "left_anti")
    gone = gone.withColumn("landing_name", landing_name(F.col("url")))
    paths = store_paths.select(F.col("path").alias("_path"), F.lit(True).alias("_p")).distinct()
    gone = gone.withColumn("_path", F.concat_ws("/", "dataset", "landing_name")).join(paths, "_path", "left")
    return gone.select("dataset", "url", "last_modified", "landing_name", F.coalesce("_p", F.lit(False)).alias("file_present"))


def landing_name_collisions(manifests: DataFrame) -> DataFrame:
    """Landing names shared by two or more current URLs of a dataset; the highest pos wins."""
    cur = current_manifest_resources(manifests).withColumn("landing_name", landing_name(F.col("url")))
    g = cur.groupBy("dataset", "landing_name").agg(
        F.array_sort(F.collect_list(F.struct("pos", "url"))).alias("l"), F.count(F.lit(1)).alias("n")
    )
    return g.where(F.col("n") >= 2).select(
        "dataset", "landing_name", F.transform("l", lambda x: x["url"]).alias("urls"),
        F.element_at("l", -1)["url"].alias("winner_url"),
    )


def fetch_succeeded(status: F.Column, body: F.Column) -> F.Column:
    return (status == 200) & is_json_document(body)


def dataset_freshness_report(manifests: DataFrame, state: DataFrame, store_paths: DataFrame) -> DataFrame:
    """Per dataset: fetches, failed fetches, last good fetch, current resources, newest stamp, due downloads."""
    ok = fetch_succeeded(F.col("status"), F.col("body"))
    f = manifests.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~ok).alias("failed_fetches"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_success_at"),
    )
    cur = current_manifest_resources(manifests)
    c = cur.groupBy("dataset").agg(F.count(F.lit(1)).alias("current_resources"), F.max("last_modified").alias("newest_stamp"))
    d = detect_resource_changes(cur, state, store_paths).groupBy("dataset").agg(F.count(F.lit(1)).alias("due_resources"))
    j = f.join(c, "dataset", "left").join(d, "dataset", "left")
    return j.select(
        "dataset", "fetches", "failed_fetches", "last_success_at",
        F.coalesce("current_resources", F.lit(0)).alias("current_resources"),
        "newest_stamp",
        F.coalesce("due_resources", F.lit(0)).alias("due_resources"),
    )


def fetch_failure_summary(manifests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Replies per dataset and HTTP status: replies, distinct URLs and empty bodies."""
    owners = explode_manifest_resources(manifests).select("url", "dataset").distinct()
    r = fetches.select("url", "status", F.octet_length("body").alias("n")).join(owners, "url", "left")
    return r.groupBy("dataset", "status").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_distinct("url").alias("urls"),
        F.count_if(F.col("n") == 0).alias("empty_bodies"),
    )


def manifest_change_log(manifests: DataFrame) -> DataFrame:
    """URLs added, removed or restamped between consecutive successful fetches of a dataset."""
    listed = first_listing(explode_manifest_resources(manifests), ["dataset", "fetch_id", "fetched_at"])
    fetches = listed.select("dataset", "fetch_id", "fetched_at").distinct()
    w = Window.partitionBy("dataset").orderBy("fetched_at", "fetch_id")
    links = fetches.withColumn("prev_id", F.lag("fetch_id").over(w)).where(F.col("prev_id").isNotNull())
    now = listed.join(links.select("fetch_id", "prev_id"), "fetch_id").select(
        "fetch_id", "url", F.col("last_modified").alias("new_stamp"), F.lit(True).alias("in_new")
    )
    before = listed.select(F.col("fetch_id").alias("prev_id"), "url", F.col("last_modified").alias("old_stamp")).join(
        links.select("fetch_id", "prev_id"), "prev_id"
    ).select("fetch_id", "url", "old_stamp", F.lit(True).alias("in_old"))
    j = now.join(before, ["fetch_id", "url"], "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("new_stamp").eqNullSafe(F.col("old_stamp")), "restamped")
    )
    j = j.withColumn("change", change).where(F.col("change").isNotNull())
    j = j.join(links.select("fetch_id", "dataset", "fetched_at"), "fetch_id")
    return j.select("dataset", "fetch_id", "fetched_at", "url", "change", "old_stamp", "new_stamp")
