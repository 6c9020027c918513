"""Fetching with a local transport, landing files on disk and scanning CSV folders."""

import gzip
import hashlib
import os
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from civiclake.operators.cleaning import drop_incomplete, fill_strings, sort_newest_first
from civiclake.sources.files import csv_scan_inferred, land_files, list_landed_files
from civiclake.sources.http import bulk_fetch, keyed_lookup


class FolderTransport:
    """Serves file:// style URLs from a folder; a missing file is a 404."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url):
        path = os.path.join(self.folder, url.rsplit("/", 1)[-1])
        if not os.path.exists(path):
            return 404, b"not found"
        with open(path, "rb") as fh:
            return 200, fh.read()


# The transport above is shipped to the Python workers with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_fetch_land_and_list(spark, scratch):
    served = os.path.join(scratch, "served")
    os.makedirs(served)
    data = b"DT_NOTIFIC;ID_MN_RESI\n01/01/2021;Betim\n"
    with open(os.path.join(served, "a.csv.gz"), "wb") as fh:
        fh.write(gzip.compress(data))
    urls = spark.createDataFrame([("http://portal/d/a.csv.gz",), ("http://portal/d/missing.csv",), (None,)], "u string")
    fetched = {r.url: r for r in bulk_fetch(urls, "u", FolderTransport(served), partitions=2).collect()}
    assert fetched["http://portal/d/a.csv.gz"].status == 200
    assert fetched["http://portal/d/missing.csv"].status == 404 and fetched["http://portal/d/missing.csv"].content is None
    ok = spark.createDataFrame(
        [("http://portal/d/a.csv.gz", "d", "a.csv", bytearray(data))], "url string, dataset string, landing_name string, content binary"
    )
    landing = os.path.join(scratch, "landing")
    receipt = land_files(ok, landing).collect()[0]
    assert receipt.path == "d/a.csv" and receipt.content_md5 == hashlib.md5(data).hexdigest()
    listed = list_landed_files(spark, landing).collect()
    assert [(r.path, r.dataset, r.file_name, bytes(r.content)) for r in listed] == [("d/a.csv", "d", "a.csv", data)]
    scanned = csv_scan_inferred(spark, os.path.join(landing, "d"))
    assert scanned.columns == ["DT_NOTIFIC", "ID_MN_RESI"] and scanned.count() == 1


def test_keyed_lookup_paces_and_templates(spark, scratch):
    with open(os.path.join(scratch, "3106200"), "wb") as fh:
        fh.write(b'[{"municipio": {"geocodigo": "3106200"}}]')
    keys = spark.createDataFrame([(3106200,), (3106200,), (1,)], "id bigint")
    got = {r.key: r.status for r in keyed_lookup(keys, "id", "http://api/municipio/%d", 0.01, FolderTransport(scratch)).collect()}
    assert got == {3106200: 200, 1: 404}


def test_cleaning_operators(spark):
    df = spark.createDataFrame([("a", 1.0, None), (None, float("nan"), "2021-01-02"), ("c", 2.0, "2021-01-03")], "s string, x double, d string")
    assert fill_strings(df, "Ignorado").where(F.col("s") == "Ignorado").count() == 1
    assert drop_incomplete(df).count() == 1
    assert [r.d for r in sort_newest_first(df, "d").collect()] == ["2021-01-03", "2021-01-02", None]
