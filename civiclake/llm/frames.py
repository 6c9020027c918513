"""Small helpers for operators that hand text columns to Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; what each took is given back before the next, as Python workers outlive their stage."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def map_blocks(docs: DataFrame, key: str, text: str, schema: str, measure: Callable, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of `docs`: the key, then the columns that `measure` returns for each block of texts.

    `measure` also gets the block's part of the columns named in `more`.

    Other columns are left behind, so their names can't clash with the results.
    """
    from civiclake.llm.textarrays import row_blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            for block in row_blocks(batch.column(1)):
                keys, *rest = (batch.column(i).slice(block.first, block.last - block.first) for i in (0, *range(2, len(more) + 2)))
                columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(block, *rest)]
                yield pa.RecordBatch.from_arrays([keys, *columns], names=[str(i) for i in range(len(columns) + 1)])

    rows = docs.select(key, text, *more)
    return rows.mapInArrow(run, StructType([rows.schema[0], *StructType.fromDDL(schema)]))


def whole(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows as one column `row` beside their text: an operator that takes `row` for the key gives whole rows back."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))


def lists(rows: np.ndarray, n: int, *values: np.ndarray) -> list[pa.Array]:
    """List columns of n rows from flat values in row order."""
    offsets = pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in values]


def spread_sample(rows: DataFrame, key: str, n: int) -> DataFrame:
    """About n rows (all, if there are fewer), chosen by the hash of the key: the same on every run."""
    total = max(1, rows.count())
    return rows if total <= n else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(n / total * (1 << 30)))
