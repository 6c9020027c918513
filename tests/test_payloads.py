"""Stored payloads, shared landing names and the coordinates export (made-up replies and positions)."""

import datetime
import gzip
import hashlib

from civiclake.plans import geo, portal
from tests.test_portal import MANIFEST_SCHEMA, T0, manifest


def test_latest_payloads_are_unpacked(spark):
    later = T0 + datetime.timedelta(hours=1)
    replies = [
        ("http://x/a.csv.gz", T0, 200, b"old"), ("http://x/a.csv.gz", later, 200, gzip.compress(b"a;b\n")),
        ("http://x/plain.csv.gz", T0, 200, b"not packed"), ("http://x/b.csv", T0, 200, gzip.compress(b"x", mtime=0)),
        ("http://x/c.csv", T0, 200, b"c"), ("http://x/c.csv", later, 500, b"error"), ("http://x/d.csv", T0, 200, b""),
    ]
    fetches = spark.createDataFrame([(u, t, s, bytearray(b)) for u, t, s, b in replies], "url string, requested_at timestamp, status int, body binary")
    found = {r.url[9:]: tuple(r)[1:] for r in portal.gunzip_payloads(fetches).collect()}
    stored = lambda name, data: (name, True, len(data), hashlib.md5(data).hexdigest())
    assert found == {"a.csv.gz": stored("a.csv", b"a;b\n"), "plain.csv.gz": ("plain.csv", False, None, None), "b.csv": stored("b.csv", gzip.compress(b"x", mtime=0))}


def test_names_that_overwrite_each_other(spark):
    listed = manifest([{"url": f"http://x/{u}"} for u in ("2/a.csv", "1/a.csv.gz", "b.csv", "b.csv")])
    rows = [("d", 1, listed), ("e", 2, manifest([{"url": "http://x/3/a.csv"}]))]
    manifests = spark.createDataFrame([(i, d, T0, 200, body) for d, i, body in rows], MANIFEST_SCHEMA)
    assert [tuple(r) for r in portal.landing_name_collisions(manifests).collect()] == [("d", "a.csv", ["http://x/2/a.csv", "http://x/1/a.csv.gz"], "http://x/1/a.csv.gz")]


def test_exported_coordinates_come_back(spark, scratch):
    coords = spark.createDataFrame([("3100001", -19.5, -43.25), ("3100002", None, None)], geo.COORDINATES_SCHEMA)
    geo.export_coordinates_csv(coords, f"{scratch}/csv")
    assert sorted(map(tuple, geo.read_coordinates_csv(spark, f"{scratch}/csv").collect())) == sorted(map(tuple, coords.collect()))
