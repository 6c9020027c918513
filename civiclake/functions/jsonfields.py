"""JSON field extraction for portal and geographic API replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written with '.' as separator, nothing around it.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def json_number_or_decimal_text(obj_json: Column, field: str) -> Column:
    """Field of a JSON object as double: a JSON number as is, a text only when it is a
    plain decimal with '.', anything else NULL."""
    as_number = F.from_json(obj_json, f"struct<{field}: double>")[field]
    raw = F.get_json_object(obj_json, f"$.{field}")
    text_number = F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast("double"))
    return F.coalesce(F.when(F.abs(as_number) < float("inf"), as_number), text_number)


def is_json_array(text: Column) -> Column:
    """True when ``text`` parses as a JSON array."""
    return F.from_json(text, "array<string>").isNotNull() & text.rlike(r"^\s*\[")
