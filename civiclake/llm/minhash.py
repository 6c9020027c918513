"""MinHash fingerprints of documents, their likeness, and the keys of their signature bands.

A text's set holds its 5-word shingles (A-Z in lower case), or its whole word sequence if it
has fewer words. Each of the hash permutations keeps the smallest image of the set; two sets
agree on a permutation with the probability of their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.frames import one_by_one
from civiclake.llm.textarrays import LOWER, Block, row_blocks, rows_of, segments, windows

PERMUTATIONS, WORDS = 128, 5
_rng = np.random.default_rng(8)
#: x -> a * x + b modulo 2 ** 64 is a permutation for every odd a.
_A = _rng.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_B = _rng.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def shingle_rows(block: Block, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each row of a block, and their row numbers; a shingle found twice comes twice."""
    found = segments(block.data, block.offsets, fold=LOWER)
    row, count = rows_of(found.bounds), np.diff(found.bounds)
    hashes = windows(found.hashes, words)
    whole = row[: len(hashes)] == row[words - 1 :]
    rows, hashes = row[: len(hashes)][whole], hashes[whole]
    short = np.flatnonzero((count > 0) & (count < words))
    if not len(short):
        return hashes, rows
    extra = np.array([windows(found.hashes[a:b], b - a)[0] for a, b in zip(found.bounds[short], found.bounds[short + 1])], np.uint64)
    order = np.argsort(rows := np.concatenate([rows, short]), kind="stable")
    return np.concatenate([hashes, extra])[order], rows[order]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest image of a set under every permutation; the largest value for an empty set."""
    out = np.full(PERMUTATIONS, np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(hashes), 2048):  # bounds the memory of a very long text
        images = hashes[at : at + 2048] * _A[:, None]
        images += _B[:, None]
        np.minimum(out, images.min(1), out=out)
    return out


def signatures(block: Block) -> np.ndarray:
    """The signature of each row's shingles."""
    hashes, rows = shingle_rows(block)
    bounds = np.searchsorted(rows, np.arange(block.last - block.first + 1))
    return np.array([signature(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])


def band_keys(signed: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One number for each band of each signature: equal where all permutations of the band agree."""
    values = signed.reshape(len(signed), -1, rows_per_band)
    return (values * _A[:rows_per_band]).sum(2) + np.arange(values.shape[1], dtype=np.uint64)


def fingerprints(texts: pa.Array) -> list[str]:
    """Four hexadecimal digits for each permutation; texts without words, null ones too, share one fingerprint."""
    coded = texts.cast(pa.large_string()).fill_null("").dictionary_encode()  # equal texts are hashed once
    prints = [x.tobytes().hex() for b in row_blocks(coded.dictionary) for x in signatures(b).astype(">u2")]
    return pa.array(prints, pa.string()).take(coded.indices).to_pylist()


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replaces the text column by its fingerprint; the other columns stay, and so do repeated rows.

    Texts are hashed whole, however long. An existing column `name` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in one_by_one(batches) for at in range(0, whole.num_rows, 500)):  # few texts at a time
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fingerprints(batch.columns[-1]), pa.string())], names=[*rest, name])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema]
    return docs.select(*rest, text).mapInArrow(run, ", ".join([*kept, f"`{name}` string"]))


def likeness(a: str, b: str) -> Column:
    """Share of permutations on which two fingerprints agree: an estimate of the Jaccard similarity."""
    x, y = (F.col(c).cast("binary") for c in (a, b))  # bytes are found by their place, characters by counting
    same = F.filter(F.sequence(F.lit(1), F.lit(4 * PERMUTATIONS - 3), F.lit(4)), lambda i: F.substr(x, i, F.lit(4)) == F.substr(y, i, F.lit(4)))
    return F.size(same) / F.lit(float(PERMUTATIONS))
