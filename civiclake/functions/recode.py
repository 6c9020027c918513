"""Reporting recodes: generic building blocks plus the gold rules of the notifications."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake import vocabulary as V


def recode_binary(col: Column, value: str, yes: str, no: str) -> Column:
    """``yes`` when ``col`` equals ``value``, else ``no`` (NULL included)."""
    return F.when(col == F.lit(value), F.lit(yes)).otherwise(F.lit(no))


def bucketize_labels(col: Column, bands: Sequence[tuple[int, int, str]], default: str) -> Column:
    """Label of the first closed range [lo, hi] holding ``col``; ``default`` otherwise."""
    expr = None
    for lo, hi, label in bands:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def recode_groups(col: Column, groups: Mapping[str, Sequence[str]]) -> Column:
    """Group label for listed values; other values, NULL included, pass through."""
    expr = None
    for label, members in groups.items():
        cond = col.isin(*members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(col)


def recode_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace listed values one to one; others pass through."""
    return recode_groups(col, {new: [old] for old, new in mapping.items()})


def place_label(col: Column) -> Column:
    return recode_binary(col, V.PLACE_HOME, *V.PLACE_LABELS)


def age_band(col: Column) -> Column:
    return bucketize_labels(col, V.AGE_BANDS, V.AGE_BAND_OTHER)


def race_group(col: Column) -> Column:
    return recode_groups(col, V.RACE_GROUPS)


def repeat_label(col: Column) -> Column:
    return recode_values(col, V.REPEAT_LABELS)
