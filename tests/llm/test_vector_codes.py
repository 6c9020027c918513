import math

import numpy as np
import pytest

from civiclake.llm import vector_codes as codes

KIND = "vec_id long, embedding array<float>, label int, error string"


def plain_nearest(parts, book):
    distances = ((parts[:, None] - book[None]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


def test_equal_average_search_finds_the_nearest_entry():
    """Few distinct values, so that sums and distances tie often."""
    rng = np.random.default_rng(1)
    for high, size in [(2, 64), (4, 64), (200, 64), (3, 1)]:
        book, parts = rng.integers(-high, high, (size, 4)), rng.integers(-high, high, (3000, 4))
        for ours, plain in zip(codes.nearest(parts, book), plain_nearest(parts, book)):
            assert (ours == plain).all()


def plain_codes(rows):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    values = np.array([[math.floor(256 * np.float32(x)) for x in r[1]] for r in rows]).reshape(len(rows), 16, -1)
    books = [values[:64, p].copy() for p in range(16)]
    for _ in range(2):
        for p, book in enumerate(books):
            found, _ = plain_nearest(values[:, p], book)
            for e in set(found):
                book[e] = values[found == e, p].sum(0) // (found == e).sum()
    found = [plain_nearest(values[:, p], books[p]) for p in range(16)]
    return books, {r[0]: ("".join(f"{f[0][i]:02x}" for f in found), sum(f[1][i] for f in found)) for i, r in enumerate(rows)}


@pytest.mark.parametrize("n", [5, 300])
def test_codes_equal_a_plain_computation(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i * 37 % 1009, rng.normal(0, 0.2, 32).astype(np.float32).tolist(), i % 3 or None, "") for i in range(n)]
    rows += [(2000 + i, rows[0][1], 1, "") for i in range(40)]  # copies of one vector
    rows += [(3000, None, 1, ""), (3001, [None] * 32, 1, ""), (3002, [float("nan")] * 32, None, ""), (3003, [math.inf] * 32, 2, "")]
    vectors = codes.whole_vectors(spark.createDataFrame(rows, KIND))
    books = codes.train(vectors)
    found = codes.with_label_errors(codes.encode(vectors, books)).collect()
    plain_books, wanted = plain_codes(rows)
    assert (books == np.array(plain_books)).all() and len(found) == n + 40
    assert {r.key: (r.code, r.error) for r in found} == wanted
    for r in found:
        assert r.label_error == sum(x.error for x in found if x.label == r.label)


def test_odd_vectors_and_an_empty_table(spark):
    """Vectors of other lengths count as if filled up with zeros; huge numbers don't overflow."""
    rows = [(1, [0.5] * 3, None, ""), (1, [0.5] * 3, None, ""), (2, [], 1, ""), (3, [3e38, -3e38], 1, "")]
    vectors = codes.whole_vectors(spark.createDataFrame(rows, KIND))
    found = codes.encode(vectors, codes.train(vectors)).collect()
    assert len(found) == 4 and all(len(r.code) == 32 and r.error == 0 for r in found)
    empty = codes.whole_vectors(spark.createDataFrame([], KIND))
    assert codes.with_label_errors(codes.encode(empty, codes.train(empty))).count() == 0
