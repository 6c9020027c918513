"""Distributed HTTP fetching with a pluggable transport.

A transport is a picklable callable ``transport(url) -> (status, body bytes)``. The default
uses the standard library with a timeout; tests and replays pass one that reads local
files. Requests run on executors, one partition at a time per task, so the number of
partitions bounds the number of concurrent connections.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str], tuple[int, bytes]]

RESULT_SCHEMA = "url string, status int, content binary, error string"


class UrllibTransport:
    """GET with a timeout; HTTP errors return their status and body."""

    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int, bytes]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read() or b""


def _fetch(batches: Iterator[pd.DataFrame], transport: Transport, interval: float) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for url in pdf["url"]:
            if interval:
                time.sleep(interval)
            try:
                status, body = transport(url)
                out.append((url, int(status), bytes(body) if status == 200 else None, None))
            except Exception as exc:
                out.append((url, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["url", "status", "content", "error"])


# Ship this module's code with the task functions, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bulk_fetch(df: DataFrame, url_col: str, transport: Transport | None = None, partitions: int = 8, interval: float = 0.0) -> DataFrame:
    """Fetch every distinct URL of ``url_col``: (url, status, content, error).

    Only status 200 keeps a body; a failed request gives NULL status and the error text.
    ``interval`` seconds are waited before each request of a task (rate limiting).
    """
    transport = transport or UrllibTransport()
    urls = df.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct().repartition(partitions)
    return urls.mapInPandas(lambda it: _fetch(it, transport, interval), RESULT_SCHEMA)


def template_url(template: str, *cols: Column) -> Column:
    """Request URL from a ``%s``-style template and key columns."""
    return F.format_string(template, *cols)


def keyed_lookup(
    df: DataFrame, key_col: str, template: str, interval: float = 2.0, transport: Transport | None = None, partitions: int = 1
) -> DataFrame:
    """One paced request per distinct key: (key, url, status, content, error).

    Each of the ``partitions`` tasks waits ``interval`` seconds before each of its requests,
    so the whole lookup makes at most ``partitions / interval`` requests per second.
    """
    keyed = df.select(F.col(key_col).alias("key")).distinct().withColumn("url", template_url(template, F.col("key")))
    fetched = bulk_fetch(keyed, "url", transport, partitions, interval)
    return keyed.join(fetched, "url").select("key", "url", "status", "content", "error")
