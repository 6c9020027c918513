"""Lenient and strict parsers for the text fields of the notification files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two digits, '/', two digits, '/', four digits and nothing around them.
DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# Most numbers are digits alone.
PLAIN_INT = r"^[0-9]{1,9}\z"

# Optional outer white space around an optional sign, digits and an optional fraction.
INT_TEXT = r"(?U)^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


def parse_date_strict(col: Column) -> Column:
    """dd/MM/yyyy text to a date; any other shape or an impossible date gives NULL."""
    year_first = F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 4, 2), F.lit("-"), F.substring(col, 1, 2))
    return F.when(col.rlike(DATE_TEXT), year_first.try_cast("date"))


def parse_int_lenient(col: Column) -> Column:
    """Integer part of a decimal text ('23.9' -> 23); junk or out-of-range values give NULL."""
    digits = F.regexp_extract(col, INT_TEXT, 1)
    return F.when(col.rlike(PLAIN_INT), col.try_cast("int")).when(col.rlike(INT_TEXT), digits.try_cast("int"))


def cast_int_strict(col: Column, what: str) -> Column:
    """Text to int, failing the job with a message naming the bad value otherwise."""
    return F.coalesce(
        F.trim(col).try_cast("int"),
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), F.coalesce(col, F.lit("NULL")))),
    )
