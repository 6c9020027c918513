"""Similarity join and best match against brute force over every pair."""

import random

from civiclake.functions.similarity import name_score
from civiclake.operators.fuzzy import best_match, similarity_join

WORDS = ["sao", "joao", "del", "rei", "belo", "horizonte", "uba", "uberaba", "betim", "bom", "jesus", "mg", "de"]


def _names(seed, n):
    rng = random.Random(seed)
    out = set()
    while len(out) < n:
        toks = rng.sample(WORDS, rng.randint(1, 3))
        s = " ".join(toks)
        if rng.random() < 0.4 and len(s) > 2:
            i = rng.randrange(len(s))
            s = s[:i] + rng.choice("aeioxz ") + s[i + 1:]
        if rng.random() < 0.1:
            s = s + " " + toks[0]
        out.add(s.strip())
    return sorted(out)


def _brute(left, right):
    pairs = {}
    for a in left:
        for b in right:
            s = name_score(a, b)
            if s is not None and s >= 90:
                pairs[(a, b)] = s
    return pairs


def test_similarity_join_equals_brute_force(spark):
    left = _names(1, 120) + ["", "uba", "ubatuba", "horizonte belo", "belo horizonte mg", "x" * 300]
    right = _names(2, 80) + ["uba", "belo horizonte", "ubatuba zona rural"]
    ldf = spark.createDataFrame([(x,) for x in left] + [(None,)], "k string")
    rdf = spark.createDataFrame([(x,) for x in right], "c string")
    got = {(r.left, r.right): r.score for r in similarity_join(ldf, "k", rdf, "c").collect()}
    expected = _brute([x for x in left if x], right)
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_best_match_ties_go_to_lowest_rank(spark):
    keys = spark.createDataFrame([("betim ou uberaba",), ("uberlnadia",), ("betin",), ("",), (None,)], "k string")
    choices = spark.createDataFrame(
        [("betim", 6), ("uberaba", 4), ("uberlandia", 3), ("uberlandia", 1), ("ubatuba", 9)], "c string, r bigint"
    )
    got = {r.key: (r.match, r.score) for r in best_match(keys, "k", choices, "c", "r").collect()}
    assert got["betim ou uberaba"] == ("uberaba", 90.0)
    assert got["uberlnadia"] == ("uberlandia", 90.0)
    assert got["betin"] == (None, None)
    assert got[""] == (None, None)
    assert None not in got
