"""Landing runs with side effects and the replay of logged fetches (made-up portal feed)."""

import datetime
import gzip
import json

import pytest
from pyspark.errors import AnalysisException

from civiclake import vocabulary as V
from civiclake.plans import landing, layers, replay
from civiclake.sources.files import list_landed_files
from civiclake.sources.tables import path_exists

T0 = datetime.datetime(2024, 1, 1)
STORE = "path string, dataset string, file_name string, modified_at timestamp, size_bytes bigint, content binary"
STATE = "dataset string, url string, last_modified string"
FETCH = "url string, requested_at timestamp, status int, content_type string, body binary"
POPULATION = "ord bigint, city string, year string, city_ibge_code bigint, estimated_population bigint, state_code string"
MANIFEST = "fetch_id bigint, dataset string, fetched_at timestamp, status int, body string"


def _manifest(fetch_id, day, resources):
    body = json.dumps({"success": True, "result": {"resources": resources}})
    return (fetch_id, "d", T0 + datetime.timedelta(days=day), 200, body)


def test_rerun_fetches_only_failures_and_keeps_old_files(spark, scratch):
    manifests = spark.createDataFrame(
        [_manifest(1, 0, [{"url": "http://p/d/a.csv.gz", "last_modified": "1"}, {"url": "http://p/d/b.csv", "last_modified": "1"}])],
        MANIFEST,
    )
    fetches = spark.createDataFrame(
        [
            ("http://p/d/a.csv.gz", T0, 200, "application/gzip", bytearray(gzip.compress(b"A;B\n1;2\n"))),
            ("http://p/d/b.csv", T0, 503, "text/html", bytearray(b"<html>busy</html>")),
        ],
        FETCH,
    )
    store = spark.createDataFrame([("d/b.csv", "d", "b.csv", T0, 3, bytearray(b"old"))], STORE)
    state = spark.createDataFrame([], STATE)
    root = f"{scratch}/landing"
    first = {r.url: r for r in landing.run_landing(spark, root, manifests, fetches, store, state).collect()}
    assert first["http://p/d/a.csv.gz"].landed and not first["http://p/d/b.csv"].landed
    files = {r.path: bytes(r.content) for r in landing.published_store(spark, root).collect()}
    assert files == {"d/a.csv": b"A;B\n1;2\n", "d/b.csv": b"old"}
    assert {r.path: bytes(r.content) for r in list_landed_files(spark, f"{root}/landed").collect()} == files
    second = {r.url: r.reason for r in landing.run_landing(spark, root, manifests, fetches, store, state).collect()}
    assert second == {"http://p/d/b.csv": "new"}
    st = {r.url: r.last_modified for r in landing.published_state(spark, root).collect()}
    assert st == {"http://p/d/a.csv.gz": "1"}


def test_replay_carries_state_across_fetches(spark):
    manifests = spark.createDataFrame(
        [
            _manifest(1, 0, [{"url": "http://p/d/a.csv", "last_modified": "1"}]),
            _manifest(2, 7, [{"url": "http://p/d/a.csv", "last_modified": "2"}, {"url": "http://p/d/c.csv"}]),
            _manifest(3, 14, [{"url": "http://p/d/a.csv", "last_modified": "2"}, {"url": "http://p/d/c.csv"}]),
        ],
        MANIFEST,
    )
    fetches = spark.createDataFrame(
        [
            ("http://p/d/a.csv", T0 - datetime.timedelta(hours=1), 200, "text/csv", bytearray(b"x")),
            ("http://p/d/c.csv", T0 + datetime.timedelta(days=8), 503, "text/html", bytearray(b"busy")),
            ("http://p/d/c.csv", T0 + datetime.timedelta(days=13), 200, "text/csv", bytearray(b"y")),
        ],
        FETCH,
    )
    state = spark.createDataFrame([("d", "http://p/d/old.csv", "0")], STATE)
    paths = spark.createDataFrame([], "path string")
    got = {r.url: (r.last_modified, r.last_landed_fetch_id) for r in replay.replay_landing_runs(manifests, state, paths, fetches).collect()}
    assert got == {
        "http://p/d/old.csv": ("0", None),
        "http://p/d/a.csv": ("2", 2),
        "http://p/d/c.csv": (None, 3),
    }


def test_replay_with_commits_equals_one_pass_replay(spark, scratch):
    manifests = spark.createDataFrame(
        [
            _manifest(1, 0, [{"url": "http://p/d/a.csv", "last_modified": "1"}]),
            _manifest(2, 7, [{"url": "http://p/d/a.csv", "last_modified": "2"}, {"url": "http://p/d/c.csv"}]),
            _manifest(3, 14, [{"url": "http://p/d/a.csv", "last_modified": "2"}, {"url": "http://p/d/c.csv"}]),
        ],
        MANIFEST,
    )
    fetches = spark.createDataFrame(
        [
            ("http://p/d/a.csv", T0 - datetime.timedelta(hours=1), 200, "text/csv", bytearray(b"x")),
            ("http://p/d/c.csv", T0 + datetime.timedelta(days=8), 503, "text/html", bytearray(b"busy")),
            ("http://p/d/c.csv", T0 + datetime.timedelta(days=13), 200, "text/csv", bytearray(b"y")),
        ],
        FETCH,
    )
    state = spark.createDataFrame([("d", "http://p/d/old.csv", "0")], STATE)
    store = spark.createDataFrame([], STORE)
    root = f"{scratch}/replay"
    # Stop after the first run: replaying again resumes and reaches the same final state.
    landing.replay_with_commits(spark, root, manifests.where("fetch_id = 1"), fetches, store, state)
    stepwise = landing.replay_with_commits(spark, root, manifests, fetches, store, state)
    one_pass = replay.replay_landing_runs(manifests, state, spark.createDataFrame([], "path string"), fetches)
    assert sorted(map(tuple, stepwise.collect()), key=repr) == sorted(map(tuple, one_pass.collect()), key=repr)


def test_a_run_writes_only_what_it_landed(spark, scratch):
    resources = [{"url": "http://p/d/a.csv", "last_modified": "1"}]
    fetches = spark.createDataFrame(
        [(f"http://p/d/{n}.csv", T0, 200, "text/csv", bytearray(n.encode())) for n in "ab"], FETCH
    )
    store = spark.createDataFrame([("d/old.csv", "d", "old.csv", T0, 3, bytearray(b"old"))], STORE)
    state = spark.createDataFrame([], STATE)
    root = f"{scratch}/landing"
    first = spark.createDataFrame([_manifest(1, 0, resources)], MANIFEST)
    landing.run_landing(spark, root, first, fetches, store, state, T0, "1")
    second = spark.createDataFrame([_manifest(2, 7, [*resources, {"url": "http://p/d/b.csv"}])], MANIFEST)
    landing.run_landing(spark, root, second, fetches, store, state, T0, "2")
    batches = spark.read.parquet(f"{root}/files/*").groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in batches] == [2, 1]
    files = {r.path: bytes(r.content) for r in landing.published_store(spark, root).collect()}
    assert files == {"d/a.csv": b"a", "d/b.csv": b"b", "d/old.csv": b"old"}


def test_refresh_continues_where_it_stopped(spark, scratch):
    line = ";".join(["15/03/2021", "01/01/1991", "30", "F", "Parda", "Belo Horizonte", "Residência", *["Sim"] * 5, "Um", "M", "H", "N"])
    body = (";".join(f.upper() for f in V.NOTICE_FIELDS) + "\n" + line + "\n").encode()
    manifests = spark.createDataFrame([_manifest(1, 0, [{"url": "http://p/d/a.csv"}])], MANIFEST)
    fetches = spark.createDataFrame([("http://p/d/a.csv", T0, 200, "text/csv", bytearray(body))], FETCH)
    store, state = spark.createDataFrame([], STORE), spark.createDataFrame([], STATE)
    population = spark.createDataFrame([(1, "BELO HORIZONTE", "2021", 3106200, 2500000, "MG")], POPULATION)
    root = f"{scratch}/refresh"
    refresh = lambda people: layers.refresh_layers(spark, root, manifests, fetches, store, state, people)
    with pytest.raises(AnalysisException):
        refresh(population.drop("city"))
    run = landing.read_pointer(spark, root)["run"]
    assert path_exists(spark, f"{root}/layers/{run}/bronze/_SUCCESS")
    assert refresh(population).count() == 1
    assert landing.read_pointer(spark, root)["run"] == run
    refresh(population)
    assert landing.read_pointer(spark, root)["run"] > run
