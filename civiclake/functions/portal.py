"""Expressions for portal manifests, resource URLs and downloaded payloads."""

from __future__ import annotations

import gzip
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# The part of a dataset manifest (package listing) the landing step reads.
MANIFEST_SCHEMA = "struct<result: struct<resources: array<string>>>"
RESOURCE_SCHEMA = "struct<url: string, last_modified: string>"


def parse_manifest(body: Column) -> Column:
    """Manifest JSON as a struct, its resources still as JSON texts, so that an odd entry leaves
    the others readable; NULL when the body is not a JSON document."""
    return F.when(is_json_document(body), F.from_json(body, MANIFEST_SCHEMA))


def parse_resource(entry: Column) -> Column:
    """URL and stamp of one listed resource; NULL fields when the entry is not an object."""
    return F.from_json(entry, RESOURCE_SCHEMA)


def is_json_document(body: Column) -> Column:
    """True when ``body`` parses as JSON."""
    return F.try_parse_json(body).isNotNull()


def landing_name(url: Column) -> Column:
    """File name a URL lands under: the text after its last '/', every '.gz' removed."""
    return F.replace(F.substring_index(url, "/", -1), F.lit(".gz"), F.lit(""))


def is_gzip_url(url: Column) -> Column:
    """Payloads of URLs ending in '.gz' are stored decompressed."""
    return url.endswith(".gz")


def _gunzip(data: bytes | None) -> bytes | None:
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(BinaryType())
def _gunzip_udf(s: pd.Series) -> pd.Series:
    return s.map(_gunzip)


def gunzip(payload: Column) -> Column:
    """Decompressed gzip bytes, or NULL when the payload is not a valid gzip stream."""
    return _gunzip_udf(payload)
