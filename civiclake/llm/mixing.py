"""Mixes sources to target weights: a proportionally fair order of their blocks.

With weight w, the j-th block of a source is released at slot floor(j / w) and due by slot
ceil((j + 1) / w). Taking the released block with the earliest deadline meets every deadline, so
after any number of slots each source is less than one block from its exact share.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.ranking import number_rows


def quotas(weights: dict[str, float], period: int) -> dict[str, int]:
    """Whole numbers of blocks per period, at least one each, closest to the weights."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    out = {s: max(1, int(x)) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[: max(0, period - sum(out.values()))]:
        out[s] += 1
    while sum(out.values()) > period:
        out[max(out, key=lambda s: (out[s] - exact[s] if out[s] > 1 else -period, s))] -= 1
    return out


def one_period(quota: dict[str, int]) -> list[tuple[str, int, int, int, int]]:
    """(source, turn, slot, release, deadline) for the blocks of one period; later periods repeat it."""
    period = sum(quota.values())
    blocks = sorted((j * period // n, -(-(j + 1) * period // n), s, j) for s, n in quota.items() for j in range(n))
    ready, out, at = [], [], 0
    for slot in range(period):
        while at < period and blocks[at][0] <= slot:
            release, deadline, source, turn = blocks[at]
            heapq.heappush(ready, (deadline, source, turn, release))
            at += 1
        deadline, source, turn, release = heapq.heappop(ready)
        out.append((source, turn, slot, release, deadline))
    return out


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", order: tuple[str, ...] = ("doc_id",), block_rows: int = 16, power: float = 0.5) -> DataFrame:
    """Adds block, release, deadline, slot and place to every row; sort by (slot, place) to read the mixture.

    `weights` are the sources' target shares; a source without one, or all by default, gets the
    share of its row count to the `power`, so small sources come up more often than they would.
    A null source counts as the empty name. No row is dropped or repeated: once a source runs
    out, its later slots stay empty and the others go on at their weights. An existing column
    named like a new one is replaced.
    """
    docs = docs.drop("block", "release", "deadline", "slot", "place")
    keys = {f"key{i}": F.col(c) for i, c in enumerate(order)}
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("of"), *(c.alias(k) for k, c in keys.items()))
    counts = {r[0]: r[1] for r in rows.groupBy("of").count().collect()}  # one number for each source
    usual = {s: n**power for s, n in counts.items()}
    given = {s: w for s, w in (weights or {}).items() if s in counts}
    scale = sum(given.values()) / sum(usual[s] for s in given) if given else 1.0
    quota = quotas({s: given.get(s, usual[s] * scale) for s in sorted(counts)}, max(1024, 1 << (8 * len(counts)).bit_length())) if counts else {}
    turns = [dict(zip(("of", "turn", "_slot", "_release", "_deadline", "each"), (*row, quota[row[0]]))) for row in one_period(quota)]
    kind = "array<struct<of string, turn long, _slot long, _release long, _deadline long, each long>>"
    table = docs.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(turns)), kind)).alias("t")).select("t.*")
    each = table.groupBy("of").agg(F.first("each").alias("each"))
    rows = number_rows(rows, ["of"], list(keys)).withColumn("block", F.expr(f"rank div {block_rows}"))
    rows = rows.join(F.broadcast(each), "of").withColumns({"turn": F.expr("block % each"), "start": F.expr("block div each") * len(turns)})
    rows = rows.join(F.broadcast(table.drop("each")), ["of", "turn"])
    out = {c: F.col("start") + F.col(f"_{c}") for c in ("release", "deadline", "slot")} | {"place": (F.col("rank") % block_rows).cast("int")}
    return rows.select("row.*", "block", *(x.alias(c) for c, x in out.items()))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows in the order of the mixture: partition by partition when written, and within each."""
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
