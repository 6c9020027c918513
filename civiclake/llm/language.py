"""Language identification by averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.frames import lists, map_blocks
from civiclake.llm.learning import Samples, counted
from civiclake.llm.textarrays import LOWER, Block

BITS, SIZES = 14, (2, 3, 4)
PIECE = 1 << 20
#: Under this calibrated probability, all other languages together are likelier than the best one.
LEAST_SCORE = 0.5
UNDETERMINED = "und"

#: Letters in lower case and bytes of other alphabets as they are; all else is a gap between words.
_FOLD = LOWER.copy()
_FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 0x20


class Model(NamedTuple):
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _subwords(block: Block, at: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of the byte n-grams that begin in a piece of the block and don't span a gap."""
    stop = min(len(block.data), at + PIECE)
    text = _FOLD[block.data[at : stop + max(SIZES) - 1]].astype(np.uint32)
    edges = np.clip(block.offsets - at, 0, stop - at)
    row = np.repeat(np.arange(len(edges) - 1, dtype=np.int32), np.diff(edges))
    room = block.offsets[1:][row] - at - np.arange(stop - at)
    gap, rows, buckets = text == 0x20, [], []
    for n in SIZES:
        size = min(stop - at, len(text) - n + 1)
        if size <= 0:
            continue
        use, key = room[:size] >= n, np.full(size, n, np.uint32)
        for k in range(n):
            key = key * np.uint32(0x01000193) ^ text[k : k + size]
            if 0 < k < n - 1:
                use &= ~gap[k : k + size]
        use &= ~(gap[:size] & gap[n - 1 : n - 1 + size])
        rows.append(row[:size][use])
        buckets.append(((key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))[use])
    return (np.concatenate(rows), np.concatenate(buckets)) if rows else (np.zeros(0, np.int32), np.zeros(0, np.uint32))


def _features(block: Block) -> list:
    found = [counted(*_subwords(block, at), 1 << BITS) for at in range(0, len(block.data), PIECE)] or [(np.zeros(0, int),) * 3]
    rows, index, counts = (np.concatenate(x) for x in zip(*found))
    keys, where = np.unique(rows * (1 << BITS) + index, return_inverse=True)  # a long text has several pieces
    counts, rows, n = np.bincount(where, counts, len(keys)), keys >> BITS, block.last - block.first
    share = counts / np.maximum(np.bincount(rows, counts, n), 1)[rows]
    return lists(rows, n, (keys & ((1 << BITS) - 1)).astype(np.int32), share.astype(np.float32))


def train(docs: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 1500, epochs: int = 12, size: int = 16) -> Model:
    """Learns from about `rows_per_language` documents of each language, chosen by hash over all of them.

    Copies of a text count once. Rows without text or language are left out; if none is left, every
    text is `und` and not accepted. A fifth of the sample is held back to set the softmax
    temperature, which makes scores probabilities.
    """
    known = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).where("text is not null and language is not null")
    # One row for each language, which the model lists in any case: the texts stay where they are read.
    rates = known.groupBy("language").agg((F.lit(float(rows_per_language)) / F.count("*")).alias("rate"))
    picked = known.join(F.broadcast(rates), "language").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("rate") * (1 << 30))
    picked = picked.select("language", "text").distinct()  # however many copies of it there are
    rows = map_blocks(picked, "language", "text", "index array<int>, value array<float>", _features).toArrow().sort_by([("language", "ascending")])
    if not rows.num_rows:
        return Model([UNDETERMINED], np.zeros((1 << BITS, size)), np.zeros((size, 1)), np.zeros(1), 1.0)
    names, label = np.unique(rows["language"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    samples = Samples(rows["index"], rows["value"], 1 << BITS)
    order = np.lexsort((np.add.reduceat(np.append(samples.value * samples.index, 0), samples.bounds[:-1]), label))
    held, use = order[::5], np.setdiff1d(order, order[::5], assume_unique=True)
    use = use if len(use) else held
    rng = np.random.default_rng(10)
    embeddings = rng.normal(0, 1 / size, (1 << BITS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(names)), np.float32), np.zeros(len(names), np.float32)
    for done, rows_, x in samples.batches(use, epochs, 32, 10):
        hidden = x @ embeddings
        error = _softmax(hidden @ weights + bias)
        error[np.arange(len(rows_)), label[rows_]] -= 1
        rate = 0.5 * (1 - done)
        back = error @ weights.T
        weights -= rate * hidden.T @ error
        bias -= rate * error.mean(0)
        embeddings -= rate * 20 * x.T @ back  # averages make a subword's own gradient small
    logits = np.concatenate([samples.dense(held[i : i + 64]) @ embeddings @ weights + bias for i in range(0, len(held), 64)])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), label[held]] + 1e-9).mean()
    temperature = float(min(2.0 ** np.arange(-3, 4, 0.25), key=loss))
    del rows, samples
    pa.default_memory_pool().release_unused()
    return Model(names.tolist(), embeddings, weights, bias, temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """(key, lang_pred, score, accepted): the likeliest language and its calibrated probability.

    A null text or one without any letter is `und` with score 0. Those, and texts scored under
    `least_score`, aren't accepted. Texts are read whole; repeated rows give repeated results.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.embeddings @ model.weights, model.bias, model.temperature))

    def measure(block: Block) -> list:
        table, bias, temperature = sent.value  # the softmax is linear in the average, so subwords can be weighed first
        n = block.last - block.first
        total, count = np.zeros((n, len(bias))), np.zeros(n)
        for at in range(0, len(block.data), PIECE):
            rows, buckets = _subwords(block, at)
            count += np.bincount(rows, minlength=n)
            for c in range(len(bias)):
                total[:, c] += np.bincount(rows, table[buckets, c], n)
        scores = _softmax((total / np.maximum(count, 1)[:, None] + bias) / temperature)
        return [scores.argmax(1).astype(np.int32), scores.max(1)]

    named = docs.select(F.col(key), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"), F.col(text).rlike(r"\p{L}").alias("letters"))

    def with_letters(block: Block, letters) -> list:
        best, score = measure(block)
        has = letters.fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
        return [np.where(has, best, -1).astype(np.int32), np.where(has, score, 0.0)]

    scored = map_blocks(named, key, "text", "best int, score double", with_letters, ("letters",))
    languages = F.array(*map(F.lit, model.languages))
    return scored.select(
        key,
        F.when(F.col("best") < 0, F.lit(UNDETERMINED)).otherwise(F.get(languages, F.col("best"))).alias("lang_pred"),
        "score",
        ((F.col("best") >= 0) & (F.col("score") >= F.lit(least_score))).alias("accepted"),
    )
