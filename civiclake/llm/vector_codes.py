"""Product codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by equal-average search. With entries in the order of their component
sums, the search begins at the part's own sum and goes outwards. A gap g between two sums means a
squared distance of at least g * g / dimension, so a direction ends where that exceeds the best
distance found; an entry at exactly that distance may still win a tie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
ROWS = 4096


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry (ties: the lower index) and its squared distance, in whole numbers."""
    order = np.argsort(book.sum(1), kind="stable")
    entries, sums, own = book[order], book.sum(1)[order], parts.sum(1)
    found, best = np.full(len(parts), len(book)), np.full(len(parts), (1 << 62) // parts.shape[1])
    start = np.searchsorted(sums, own)
    ways = {1: (np.arange(len(parts)), start), -1: (np.arange(len(parts)), start - 1)}
    while ways:
        for step, (rows, at) in [*ways.items()]:
            inside = (at >= 0) & (at < len(book))
            rows, at = rows[inside], at[inside]
            near = (sums[at] - own[rows]) ** 2 <= parts.shape[1] * best[rows]
            rows, at = rows[near], at[near]
            if not len(rows):
                del ways[step]
                continue
            distance = ((parts[rows] - entries[at]) ** 2).sum(1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], order[at[better]]
            ways[step] = rows, at + step
    return found, best


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, vector, label) of the rows whose vector is there and holds finite numbers only.

    Shorter vectors are filled up with zeros to the length of the longest, and that to a multiple
    of the number of parts.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<float>").alias("vector"), F.col(label).alias("label")).where(F.coalesce(finite, F.lit(False)))
    width = max(1, -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 0) // PARTS)) * PARTS
    short = F.size("vector") < width
    return kept.withColumn("vector", F.when(short, F.concat("vector", F.array_repeat(F.lit(0).cast("float"), width - F.size("vector")))).otherwise(F.col("vector")))


def _numbers(vectors: pa.Array) -> np.ndarray:
    """Components as whole numbers, by row and part; those too large to square count as the largest that aren't."""
    values = vectors.flatten().to_numpy().reshape(len(vectors), PARTS, -1)
    most = (1 << 28) // values.shape[2]
    return np.floor(values.astype(np.float64) * SCALE).clip(-most, most).astype(np.int64)


def _by_batch(work: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield work(batch.slice(at, ROWS))

    return run


def _assigned(values: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, errors = zip(*(nearest(values[:, p], books[p]) for p in range(PARTS)))
    return np.column_stack(found), np.column_stack(errors)


def train(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) from all `vectors`, starting from those with the smallest keys.

    In each round an entry moves to the rounded-down mean of its parts; entries without any stay.
    Fewer vectors than entries give as many entries as there are vectors.
    """
    first = vectors.orderBy("key", "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return np.zeros((PARTS, 0, 1), np.int64)
    books = np.ascontiguousarray(_numbers(first).transpose(1, 0, 2))
    for _ in range(rounds):
        sent = vectors.sparkSession.sparkContext.broadcast(books)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The task's sum of each component of each entry's parts, and their count behind the components."""
            total = np.zeros((*sent.value.shape[:2], sent.value.shape[2] + 1), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    values = _numbers(batch.column(0).slice(at, ROWS))
                    found, _ = _assigned(values, sent.value)
                    for p in range(PARTS):
                        np.add.at(total[p], found[:, p], np.pad(values[:, p], ((0, 0), (0, 1)), constant_values=1))
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"cell": cells, "total": total.ravel()[cells]})

        moved = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        summed = vectors.select("vector").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total"))
        for cell, total in summed.collect():  # one number for each component of the codebooks
            moved.ravel()[cell] = total
        count = moved[:, :, -1:]
        books = np.where(count > 0, moved[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(key, label, code, error): two hexadecimal digits for each part, and the squared distance to what they stand for."""
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def codes(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, errors = _assigned(_numbers(batch.column(2)), sent.value)
        digits = found.astype(np.uint8).tobytes().hex()
        texts = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(errors.sum(1))], names=["key", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.select("key", "label", "vector").mapInArrow(_by_batch(codes), f"key {kinds['key']}, label {kinds['label']}, code string, error long")


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds `label_error`: the error summed over all rows of the same label, nulls together."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
