"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

A text's score is b + sum(w_i x_i) + sum over i < j of <v_i, v_j> x_i x_j. The pairwise part is
(|sum(v_i x_i)|^2 - sum(|v_i|^2 x_i^2)) / 2, so it takes time linear in the number of features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.frames import lists, map_blocks, spread_sample
from civiclake.llm.learning import Samples, counted
from civiclake.llm.textarrays import LOWER, NEWLINE, SPACE, Block, rows_of, segments

WORD_BITS, META_BITS, LEVELS = 14, 8, 12
RANK = 8


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _flags(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_KINDS = [_flags("#*$%&<>"), _flags("|"), _flags("!?"), _flags(".,;:"), _flags("0123456789"), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags("{}[]()=/\\_@"), np.arange(256) >= 128]


def _statistics(block: Block, words, lines) -> np.ndarray:
    """Shares between 0 and 1 that describe each text's structure, one column each."""
    n, size = block.last - block.first, np.maximum(np.diff(block.offsets), 1)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
    row, count = rows_of(words.bounds), np.maximum(np.diff(words.bounds), 1)
    again = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])])
    distinct = lambda hashes, rows: np.bincount(rows[np.unique(hashes + rows.astype(np.uint64), return_index=True)[1]], minlength=n)
    line_count = np.maximum(np.diff(lines.bounds), 1)
    return np.column_stack([
        *(total(kind[block.data]) / size for kind in _KINDS),
        np.bincount(row, again, n) / count,
        distinct(words.hashes, row) / count,
        1 - distinct(words.hashes, row) / count,
        1 - distinct(lines.hashes, rows_of(lines.bounds)) / line_count,
        np.minimum(1, count / size * 2),
        np.minimum(1, 8 / count),
        np.minimum(1, line_count / count),
    ])


STATISTICS = len(_KINDS) + 7
#: Labelled documents that a model learns from.
SAMPLE = 12_000
WIDTH = (1 << WORD_BITS) + (1 << META_BITS) + STATISTICS * LEVELS


def _features(block: Block, meta: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, index, value) of each text's features: its words with length 1 together, the others with value 1."""
    n = block.last - block.first
    words, lines = segments(block.data, block.offsets, SPACE, LOWER), segments(block.data, block.offsets, NEWLINE)
    row, index, counts = counted(rows_of(words.bounds), (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), 1 << WORD_BITS)
    value = np.log1p(counts)
    value /= np.sqrt(np.bincount(row, value * value, n))[row]
    levels = np.minimum(LEVELS - 1, -np.log2(_statistics(block, words, lines).clip(0, 1) + 2.0 ** (1 - LEVELS))).clip(0).astype(np.int64)
    levels += np.arange(STATISTICS) * LEVELS + (1 << WORD_BITS) + (1 << META_BITS)
    hashed = np.array(meta.to_pylist(), np.int64).reshape(n, -1) + (1 << WORD_BITS)
    hashed = [np.unique(x) for x in hashed]  # two columns may share a bucket
    rows = np.concatenate([row, np.repeat(np.arange(n), STATISTICS), np.repeat(np.arange(n), [len(x) for x in hashed])])
    index = np.concatenate([index, levels.ravel(), *hashed]).astype(np.int32)
    value = np.concatenate([value, np.ones(len(rows) - len(value))])
    order = np.argsort(rows, kind="stable")
    return rows[order], index[order], value[order].astype(np.float32)


def _metadata(names: tuple[str, ...]) -> Column:
    """A bucket for each metadata column: numbers by their order of magnitude, others by their value."""
    values = [F.concat_ws("=", F.lit(c), F.coalesce(F.floor(F.log2(F.abs(F.expr(f"try_cast(`{c}` as double)")) + 1) * 2).cast("string"), F.col(c).cast("string"))) for c in names]
    return F.array(*(F.pmod(F.xxhash64(v), F.lit(1 << META_BITS)) for v in values)).cast("array<bigint>")


def _input(docs: DataFrame, text: str, metadata: tuple[str, ...], *columns: Column) -> DataFrame:
    return docs.select(*columns, F.col(text).alias("text"), _metadata(metadata).alias("meta"))


def labelled(docs: DataFrame, labels: DataFrame, key: str = "doc_id", rows: int = SAMPLE) -> DataFrame:
    """The documents of about `rows` labels, chosen by the hash of the key.

    The labels are thinned before the join, so that it broadcasts them and moves no text.
    """
    return docs.join(F.broadcast(spread_sample(labels, key, rows)), key)


def train(docs: DataFrame, label: str = "quality", text: str = "text", metadata: tuple[str, ...] = ("n_chars",), rows: int = SAMPLE, epochs: int = 8) -> Model:
    """Fits the machine to about `rows` labelled documents, chosen by the hash of text and label.

    Rows without a label are left out; null texts count as empty. With no labelled row the model
    scores every text 0.5.
    """
    known = _input(docs, text, metadata, F.col(label).cast("int").alias("label")).where("label is not null")
    known = spread_sample(known.withColumn("spread", F.hash("text", "label")), "spread", rows)

    def measure(block: Block, meta: pa.Array) -> list:
        row, index, value = _features(block, meta)
        return lists(row, block.last - block.first, index, value)

    table = map_blocks(known, "label", "text", "index array<int>, value array<float>", measure, ("meta",)).toArrow()
    weights, factors = np.zeros(WIDTH, np.float32), np.random.default_rng(1).normal(0, 0.05, (WIDTH, RANK)).astype(np.float32)
    if not table.num_rows:
        return Model(0.0, weights, 0 * factors)
    samples, target = Samples(table["index"], table["value"], WIDTH), table["label"].to_numpy().astype(np.float32)
    sums = np.add.reduceat(samples.value * samples.index, samples.bounds[:-1])
    order = np.lexsort((sums, target))  # the same order on every run
    bias, slow_w, slow_v, slow_b = 0.0, np.full_like(weights, 1e-2), np.full_like(factors, 1e-2), 1e-2
    for _, batch, x in samples.batches(order, epochs, 64, 1):
        inner, squares = x @ factors, x * x
        score = bias + x @ weights + 0.5 * ((inner * inner).sum(1) - squares @ (factors * factors).sum(1))
        error = (1 / (1 + np.exp(-score)) - target[batch]) / len(batch)
        for values, slow, slope in (
            (weights, slow_w, x.T @ error + 1e-5 * weights),
            (factors, slow_v, x.T @ (error[:, None] * inner) - factors * (squares.T @ error)[:, None] + 1e-5 * factors),
        ):
            slow += slope * slope
            values -= 0.1 * slope / np.sqrt(slow)
        slow_b += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(slow_b)
    del table, samples
    pa.default_memory_pool().release_unused()
    return Model(float(bias), weights, factors)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """(key, score): the probability of the good label for every document; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def measure(block: Block, meta: pa.Array) -> list:
        bias, weights, factors = sent.value
        row, index, value = _features(block, meta)
        n = block.last - block.first
        linear = np.bincount(row, weights[index] * value, n)
        squares = np.bincount(row, (factors * factors).sum(1)[index] * value * value, n)
        inner = np.column_stack([np.bincount(row, factors[index, k] * value, n) for k in range(RANK)])
        return [1 / (1 + np.exp(-(bias + linear + 0.5 * ((inner * inner).sum(1) - squares))))]

    return map_blocks(_input(docs, text, metadata, F.col(key)), key, "text", "score double", measure, ("meta",))
