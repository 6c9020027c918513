"""Name similarity score on a 0-100 scale.

The score of two normalized names a and b, with q = longer length / shorter length:

* none if either string is empty;
* q < 1.5: max(R(a, b), 0.95 * R(sorted tokens), 0.95 * T);
* 1.5 <= q <= 8: exactly 90 when the shorter is a substring of the longer, else none;
* q > 8: none.

R(x, y) = 200 * LCS(x, y) / (|x| + |y|), LCS being the longest common subsequence.
Sorted tokens: the white-space separated tokens sorted and joined by one space.
T = max(R(I, A), R(I, B), R(A, B)), I the sorted distinct shared tokens joined, A = I
followed by a's other sorted distinct tokens, B likewise.

Only identical strings score 100. The LCS length is computed with the bit-parallel
method of Hyyro (2004), one machine word per 64 characters via Python integers.

These are small per-pair helpers; Spark generates and distributes the candidate pairs
(see ``civiclake.operators.fuzzy``), and :func:`score_pairs` scores them in Arrow batches.
"""

from __future__ import annotations

import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        m = masks.get(ch)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a, b) / total


def sorted_tokens(s: str) -> str:
    return " ".join(sorted(s.split()))


def token_set_ratio(a: str, b: str) -> float:
    ta, tb = set(a.split()), set(b.split())
    shared = " ".join(sorted(ta & tb))
    only_a = " ".join(sorted(ta - tb))
    only_b = " ".join(sorted(tb - ta))
    full_a = " ".join(p for p in (shared, only_a) if p)
    full_b = " ".join(p for p in (shared, only_b) if p)
    return max(ratio(shared, full_a), ratio(shared, full_b), ratio(full_a, full_b))


def name_score(a: str | None, b: str | None) -> float | None:
    """Score of two normalized names, or None when it cannot reach the substring level."""
    if not a or not b:
        return None
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    q = len(long_) / len(short)
    if q < 1.5:
        return max(
            ratio(a, b),
            0.95 * ratio(sorted_tokens(a), sorted_tokens(b)),
            0.95 * token_set_ratio(a, b),
        )
    if q <= 8.0:
        return 90.0 if short in long_ else None
    return None


class _Profile:
    """Character and token sizes of one name, for :func:`score_upper_bound`."""

    __slots__ = ("length", "chars", "ws", "nt", "nd", "slen", "dlen")

    def __init__(self, s: str):
        tokens = s.split()
        distinct = set(tokens)
        self.length = len(s)
        self.chars = Counter(ch for ch in s if not ch.isspace())
        self.ws = len(s) - sum(self.chars.values())
        self.nt, self.nd = len(tokens), len(distinct)
        self.slen = len(" ".join(tokens))
        self.dlen = sum(len(t) for t in distinct) + max(len(distinct) - 1, 0)


def score_upper_bound(pa: _Profile, pb: _Profile) -> float:
    """Upper bound of the near-length score from character overlap alone.

    An LCS never exceeds the multiset overlap of the two strings, so each ratio is bounded
    by the overlap of non-space characters plus the fewest spaces either side can match.
    """
    ov = sum((pa.chars & pb.chars).values())
    r0 = 200.0 * (ov + min(pa.ws, pb.ws)) / (pa.length + pb.length)
    o1 = min(ov + min(pa.nt, pb.nt) - 1, pa.slen, pb.slen)
    r1 = 200.0 * o1 / (pa.slen + pb.slen) if pa.slen + pb.slen else 0.0
    x = min(ov + min(pa.nd, pb.nd) - 1, pa.dlen, pb.dlen)
    t = 0.0
    if x > 0:
        t = max(200.0 * x / (x + pa.dlen), 200.0 * x / (x + pb.dlen), 200.0 * x / (pa.dlen + pb.dlen))
    return max(r0, 0.95 * r1, 0.95 * t)


def scores_at_least(a: pd.Series, b: pd.Series, cutoff: float) -> pd.Series:
    """Scores of aligned name pairs, None where the score cannot reach ``cutoff``.

    Pairs of similar length first pass the character-overlap bound, so the LCS runs only
    for pairs that can qualify; each distinct name is profiled once per batch.
    """
    profiles: dict[str, _Profile] = {}

    def prof(s: str) -> _Profile:
        p = profiles.get(s)
        if p is None:
            p = profiles[s] = _Profile(s)
        return p

    out = []
    for x, y in zip(a, b):
        if not x or not y:
            out.append(None)
            continue
        short, long_ = (x, y) if len(x) <= len(y) else (y, x)
        if len(long_) * 2 < len(short) * 3 and x != y and score_upper_bound(prof(x), prof(y)) < cutoff - 1e-9:
            out.append(None)
            continue
        out.append(name_score(x, y))
    return pd.Series(out, dtype="float64")


# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(DoubleType())
def _score_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([name_score(x, y) for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(DoubleType())
def _score90_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return scores_at_least(a, b, 90.0)


def score_pairs(a: Column, b: Column, at_least_90: bool = False) -> Column:
    """Score two string columns pair by pair (Arrow-batched Python).

    With ``at_least_90`` the result is None for every pair that cannot reach 90, which
    skips most LCS computations.
    """
    return _score90_udf(a, b) if at_least_90 else _score_udf(a, b)
