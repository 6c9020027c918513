"""Minibatches for the models that are trained in numpy on a bounded sample of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class Samples:
    """Sparse feature rows from list columns `index` and `value`."""

    def __init__(self, index: pa.ChunkedArray, value: pa.ChunkedArray, width: int) -> None:
        self.width, self.size = width, len(index)
        index, value = index.combine_chunks(), value.combine_chunks()
        self.bounds = np.concatenate([[0], np.cumsum([len(x) for x in index])]).astype(np.int64)
        self.index, self.value = index.flatten().to_numpy(), value.flatten().to_numpy().astype(np.float32)

    def dense(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), self.width), np.float32)
        for i, r in enumerate(rows):
            at = slice(self.bounds[r], self.bounds[r + 1])
            out[i, self.index[at]] = self.value[at]
        return out

    def batches(self, rows: np.ndarray, epochs: int, size: int, seed: int) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """(share of the training done, row numbers, dense features), shuffled anew in each epoch."""
        rng, done, steps = np.random.default_rng(seed), 0, epochs * -(-len(rows) // size)
        for _ in range(epochs):
            order = rng.permutation(rows)
            for at in range(0, len(order), size):
                yield done / steps, order[at : at + size], self.dense(order[at : at + size])
                done += 1


def counted(rows: np.ndarray, index: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, index) pairs in order, and how often each occurs."""
    keys, counts = np.unique(rows.astype(np.int64) * width + index, return_counts=True)
    return keys // width, keys % width, counts
