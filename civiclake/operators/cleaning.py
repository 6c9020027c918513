"""Cleaning operators for any table: incomplete rows, missing text, newest rows first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL (and no NaN in floating columns) in any column."""
    conds = []
    for f in df.schema.fields:
        c = F.col(f.name).isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = c & ~F.isnan(f.name)
        conds.append(c)
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def fill_strings(df: DataFrame, sentinel: str) -> DataFrame:
    """Replace NULL by ``sentinel`` in string columns only."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit(sentinel)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def sort_newest_first(df: DataFrame, col: str) -> DataFrame:
    """Order by ``col`` descending, NULLs last; meant as the last step before output."""
    return df.orderBy(F.col(col).desc_nulls_last())
