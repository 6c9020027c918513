"""Training-order materialisation: token sequences of one length, each at its slot of a keyed permutation.

A reader takes slots one after another from fixed-stride shards and gets a shuffled corpus by
sequential reads; to resume, it needs the last slot only, and the key gives back any sequence's
number from its slot.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from civiclake.llm.bpe import codec, default_file
from civiclake.llm.frames import map_blocks, one_by_one
from civiclake.llm.textarrays import mix
from civiclake.operators.materialize import materialize

ROUNDS = 4
#: Shards are written in so many parts, one after another; only one part's tokens are shuffled at a time.
PARTS = 4


def _feistel(x: np.ndarray, half: int, key: int, back: bool) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
        salt = np.uint64((key * ROUNDS + r) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        if back:
            left, right = right ^ (mix(left + salt) & mask), left
        else:
            left, right = right, left ^ (mix(right + salt) & mask)
    return left << np.uint64(half) | right


def permute(numbers: np.ndarray, size: int, key: int, back: bool = False) -> np.ndarray:
    """A permutation of 0..size - 1 chosen by the key; `back` undoes it.

    The Feistel network permutes the next power of four; values that fall outside walk on along
    their cycle until they are back inside.
    """
    half = max(1, -(-max(1, size - 1).bit_length() // 2))
    out = _feistel(np.asarray(numbers).astype(np.uint64), half, key, back)
    while (outside := out >= size).any():
        out[outside] = _feistel(out[outside], half, key, back)
    return out.astype(np.int64)


def _sequences(ids: pa.ListArray, length: int, end: int) -> list[pa.Array]:
    """Each row's ids and an end token, cut into sequences of little-endian numbers and filled up with end tokens."""
    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy()
    counts = np.diff(offsets) + 1
    rows = -(-counts // length)
    out = np.full(int(rows.sum()) * length, end, "<u2" if end < 1 << 16 else "<u4")
    starts = np.concatenate([[0], np.cumsum(rows)]) * length
    out[np.arange(len(values)) + np.repeat(starts[:-1] - offsets[:-1], counts - 1)] = values
    stride = length * out.itemsize
    tokens = pa.Array.from_buffers(pa.binary(stride), int(rows.sum()), [None, pa.py_buffer(out)]).cast(pa.binary())
    return [pa.ListArray.from_arrays(pa.array((starts // length).astype(np.int32)), tokens), pa.array(counts.astype(np.int64))]


def training_order(docs: DataFrame, length: int = 512, rows_per_shard: int = 8192, seed: int = 0, key: str = "doc_id", text: str = "text", path: str | None = None, end: int = 50256) -> DataFrame:
    """One row per sequence: slot, shard, offset (bytes into the shard), key, piece, n_tokens and tokens.

    Every document gives its tokens and one end token, so null and empty texts give one sequence
    too. Slots run from 0 without gaps; each shard holds `rows_per_shard` of them, the last one
    the rest. Partitions hold ranges of whole shards, sorted by slot. The tokens are first written to
    the checkpoint folder, since their number must be known before any sequence gets its slot.
    """
    path = path or default_file()
    found = map_blocks(docs, key, text, "_all array<binary>, _total long", lambda block: _sequences(codec(path).encode(block), length, end))
    found = found.select(F.col(key), F.posexplode("_all").alias("piece", "tokens"), "_total")
    found = materialize(found.withColumn("_id", F.monotonically_increasing_id()))  # the task, then 33 bits that count its rows
    task, within = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    counts = sorted((r[0], r[1]) for r in found.groupBy(task.alias("task")).count().collect())  # one number for each task
    total = sum(n for _, n in counts)
    starts = dict(zip((t for t, _ in counts), accumulate((n for _, n in counts), initial=0)))

    @F.pandas_udf("long")
    def slot(tasks: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series(permute((tasks.map(starts) + places).to_numpy(), total, seed))

    stride = length * (2 if end < 1 << 16 else 4)
    placed = found.withColumn("slot", slot(task, within)).select(
        "slot",
        F.expr(f"slot div {rows_per_shard}").alias("shard"),
        (F.col("slot") % rows_per_shard * stride).alias("offset"),
        key,
        "piece",
        F.least(F.lit(length), F.col("_total") - F.col("piece") * length).cast("int").alias("n_tokens"),
        "tokens",
    )
    return placed.repartitionByRange("shard").sortWithinPartitions("slot")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _file(root: str, shard: int) -> str:
    return f"{root}/{shard:010d}.tokens"


def _runs(shards: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last + 1) of each run of rows in one shard."""
    return pairwise([0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]) if len(shards) else iter(())


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    current, staged, out = None, "", None
    for batch in one_by_one(batches):
        shards = batch.column("shard").to_numpy()
        for first, end in _runs(shards):
            if shards[first] != current:
                if out:
                    out.close()
                    store.move(staged, _file(root, current))
                current, staged = shards[first], f"{root}/.{uuid.uuid4().hex}.part"
                out = store.open_output_stream(staged)
            out.write(b"".join(batch.column("tokens").slice(first, end - first).to_pylist()))
        yield batch.drop_columns(["tokens"])
    if out:
        out.close()
        store.move(staged, _file(root, current))


def _read(batches: Iterator[pa.RecordBatch], folder: str, stride: int) -> Iterator[pa.RecordBatch]:
    store, root = _store(folder)
    for batch in one_by_one(batches):
        shards, offsets, tokens = batch.column("shard").to_numpy(), batch.column("offset").to_numpy(), []
        for first, end in _runs(shards):
            places = offsets[first:end]
            start = int(places.min())
            with store.open_input_file(_file(root, shards[first])) as file:
                data = file.read_at(int(places.max()) + stride - start, start)
            tokens += [data[i : i + stride] for i in (places - start).tolist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.binary())], names=[*batch.schema.names, "tokens"])


def write_shards(sequences: DataFrame, folder: str) -> DataFrame:
    """Writes the sequences of `training_order` to one file for each shard; returns their other columns.

    A file holds nothing but its sequences' tokens, one after another, so a sequence lies at its
    `offset`. It gets its name only when it is complete, and a task that runs again writes the
    same file. `folder` is storage that all executors reach. No sequences give no files.
    """
    index = StructType([f for f in sequences.schema if f.name != "tokens"])
    parts = (sequences.where(F.col("shard") % PARTS == i) for i in range(PARTS))
    return reduce(DataFrame.union, [materialize(part.mapInArrow(lambda batches: _write(batches, folder), index)) for part in parts])


def read_tokens(index: DataFrame, folder: str, length: int = 512, end: int = 50256) -> DataFrame:
    """Adds the tokens that the files hold at each row's place.

    `index` is what `write_shards` returned, or any part of it: to resume after a slot, keep the
    later ones, and earlier shards aren't opened. Rows in the order of their slots are read
    sequentially. `length` and `end` are those of `training_order`.
    """
    stride = length * (2 if end < 1 << 16 else 4)
    return index.mapInArrow(lambda batches: _read(batches, folder, stride), StructType([*index.schema, StructField("tokens", BinaryType())]))
