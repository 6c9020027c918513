"""Manifest parsing, change detection, state upsert and payload handling on made-up replies."""

import datetime
import gzip
import hashlib
import json

from pyspark.sql import functions as F

from civiclake.plans import portal

T0 = datetime.datetime(2024, 1, 1)
MANIFEST_SCHEMA = "fetch_id bigint, dataset string, fetched_at timestamp, status int, body string"


def manifest(resources):
    return json.dumps({"success": True, "result": {"name": "d", "resources": resources}})


def test_explode_and_current(spark):
    good = manifest([
        {"url": "http://x/d/a.csv.gz", "last_modified": "2024-01-01T00:00:00.000000"},
        {"name": "no url"},
        {"url": None},
        {"url": "http://x/d/b.csv"},
        {"url": "http://x/d/a.csv.gz", "last_modified": "2024-02-01T00:00:00.000000"},
    ])
    rows = [
        (1, "d", T0, 200, good),
        (2, "d", T0 + datetime.timedelta(days=7), 200, good[:40]),
        (3, "e", T0, 503, "<html>busy</html>"),
        (4, "e", T0 + datetime.timedelta(days=1), 200, manifest([{"url": "http://x/e/c.csv"}])),
    ]
    m = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    e = portal.explode_manifest_resources(m).orderBy("fetch_id", "pos").collect()
    assert [(r.fetch_id, r.pos, r.url, r.last_modified) for r in e] == [
        (1, 0, "http://x/d/a.csv.gz", "2024-01-01T00:00:00.000000"),
        (1, 3, "http://x/d/b.csv", None),
        (1, 4, "http://x/d/a.csv.gz", "2024-02-01T00:00:00.000000"),
        (4, 0, "http://x/e/c.csv", None),
    ]
    cur = {r.dataset: r for r in portal.current_manifest_resources(m).collect()}
    # The latest fetch of d is cut off, so d lists nothing now.
    assert set(cur) == {"e"}


def test_changes_state_and_receipts(spark):
    cur = spark.createDataFrame(
        [
            ("d", 1, 0, "http://x/d/new.csv.gz", "s1"),
            ("d", 1, 1, "http://x/d/changed.csv", "s2"),
            ("d", 1, 2, "http://x/d/same.csv", None),
            ("d", 1, 3, "http://x/d/gone.csv", "s4"),
            ("d", 1, 4, "http://x/d/bad.csv.gz", "s5"),
        ],
        "dataset string, fetch_id bigint, pos int, url string, last_modified string",
    )
    state = spark.createDataFrame(
        [
            ("d", "http://x/d/changed.csv", "s1"),
            ("d", "http://x/d/same.csv", None),
            ("d", "http://x/d/same.csv", None),
            ("d", "http://x/d/gone.csv", "s4"),
            ("d", "http://x/d/old.csv", "s0"),
            ("d", "http://x/d/bad.csv.gz", "s0"),
        ],
        "dataset string, url string, last_modified string",
    )
    paths = spark.createDataFrame([("d/changed.csv",), ("d/same.csv",)], "path string")
    due = {r.url: r.reason for r in portal.detect_resource_changes(cur, state, paths).collect()}
    assert due == {
        "http://x/d/new.csv.gz": "new",
        "http://x/d/changed.csv": "changed",
        "http://x/d/gone.csv": "missing",
        "http://x/d/bad.csv.gz": "changed",
    }
    payload = b"A;B\n1;2\n"
    fetches = spark.createDataFrame(
        [
            ("http://x/d/new.csv.gz", T0, 503, bytearray(b"busy")),
            ("http://x/d/new.csv.gz", T0 + datetime.timedelta(hours=1), 200, bytearray(gzip.compress(payload))),
            ("http://x/d/changed.csv", T0, 200, bytearray(b"")),
            ("http://x/d/bad.csv.gz", T0, 200, bytearray(b"not gzip")),
        ],
        "url string, requested_at timestamp, status int, body binary",
    )
    receipts = {r.url: r for r in portal.land_changed_resources(cur, state, paths, fetches).collect()}
    assert receipts["http://x/d/new.csv.gz"].landed
    assert receipts["http://x/d/new.csv.gz"].content_md5 == hashlib.md5(payload).hexdigest()
    assert not receipts["http://x/d/changed.csv"].landed
    assert not receipts["http://x/d/bad.csv.gz"].landed
    assert receipts["http://x/d/gone.csv"].status is None and not receipts["http://x/d/gone.csv"].landed
    new_state = {r.url: (r.last_modified, r.updated) for r in portal.upsert_landing_state(state, portal.land_changed_resources(cur, state, paths, fetches)).collect()}
    assert new_state["http://x/d/new.csv.gz"] == ("s1", True)
    assert new_state["http://x/d/changed.csv"] == ("s1", False)
    assert new_state["http://x/d/old.csv"] == ("s0", False)
    assert len(new_state) == 6


def test_landing_names(spark):
    urls = ["http://x/a.csv.gz", "http://x/a.gz.csv", "http://x/a.csv.gz?v=2", "http://x/A.CSV.GZ"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    from civiclake.functions.portal import is_gzip_url, landing_name

    got = {r.url: (r.n, r.z) for r in df.select("url", landing_name(F.col("url")).alias("n"), is_gzip_url(F.col("url")).alias("z")).collect()}
    assert got == {
        "http://x/a.csv.gz": ("a.csv", True),
        "http://x/a.gz.csv": ("a.csv", False),
        "http://x/a.csv.gz?v=2": ("a.csv?v=2", False),
        "http://x/A.CSV.GZ": ("A.CSV.GZ", False),
    }
