"""Spark jobs against their DuckDB reference SQL on the smallest scale of the given tables."""

import math
import os

import duckdb
import pytest

from civiclake.plans import catalog
from civiclake.plans.reference import reference_sql

TABLES = ["notices", "city_population", "portal_manifests", "landing_state", "raw_files", "resource_fetches",
          "municipality_lists", "station_replies"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(reference_sql()[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(catalog, name)(spark, base).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
