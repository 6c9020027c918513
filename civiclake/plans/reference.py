"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the plans computes the same rows as the query of that
name, over the input tables registered as views under their own names. The tests compare
the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files("civiclake.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
