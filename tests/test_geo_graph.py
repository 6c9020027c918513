"""Nearest neighbours and connected components against brute force (made-up points)."""

import math
import random

from pyspark.sql import functions as F

from civiclake.operators.components import connected_components
from civiclake.plans.geo import EARTH_RADIUS_KM, nearest_neighbours


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_knn_matches_brute_force(spark):
    rng = random.Random(3)
    pts = {f"{3100000 + i}": (rng.uniform(-22, -14), rng.uniform(-51, -40)) for i in range(150)}
    pts["dense1"] = pts["dense2"] = (-19.0, -44.0)
    pts["far"] = (-5.0, -35.0)
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()], "id string, latitude double, longitude double")
    got = {}
    for r in nearest_neighbours(df, 5).collect():
        got.setdefault(r.id, []).append((r.rank, r.neighbor, r.distance_km))
    for k, p in pts.items():
        exp = sorted(((_hav(p, q), j) for j, q in pts.items() if j != k), key=lambda t: (t[0], t[1]))[:5]
        ranked = sorted(got[k])
        assert [n for _, n, _ in ranked] == [j for _, j in exp], k
        assert all(abs(d - e[0]) < 1e-6 for (_, _, d), e in zip(ranked, exp))


def test_components_match_union_find(spark):
    rng = random.Random(5)
    verts = [f"v{i:03d}" for i in range(200)]
    edges = [(rng.choice(verts), rng.choice(verts)) for _ in range(150)]
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in verts:
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(g) for g in groups.values() for v in g}
    vdf = spark.createDataFrame([(v,) for v in verts], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = dict(connected_components(vdf, edf).select("id", "component").collect())
    assert got == expected
