"""Name score: worked examples, LCS against dynamic programming, and symmetry."""

from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.functions.similarity import lcs_length, name_score

CASES = [
    ("belo horizonte", "belo horizonte", 100.0),
    ("horizonte belo", "belo horizonte", 95.0),
    ("belo horizonte mg", "belo horizonte", 95.0),
    ("contgem", "contagem", 93.33333333333333),
    ("belo horizonti", "belo horizonte", 92.85714285714286),
    ("uberlnadia", "uberlandia", 90.0),
    ("uberaba zona rural", "uberaba", 90.0),
    ("ubatuba", "uba", 90.0),
    ("betin", "betim", 80.0),
    ("uba", "uberaba", None),
    ("a", "uberlandia", None),
    ("", "uba", None),
]


def test_worked_examples():
    for a, b, expected in CASES:
        got = name_score(a, b)
        if expected is None:
            assert got is None, (a, b, got)
        else:
            assert abs(got - expected) < 1e-9, (a, b, got)


def _dp_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="abcd é", max_size=90), st.text(alphabet="abcd é", max_size=90))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == _dp_lcs(a, b)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab c", min_size=1, max_size=20), st.text(alphabet="ab c", min_size=1, max_size=20))
def test_score_is_symmetric_and_only_identity_scores_100(a, b):
    s1, s2 = name_score(a, b), name_score(b, a)
    assert s1 == s2
    if s1 is not None and s1 >= 100.0:
        assert a == b
