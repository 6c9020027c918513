"""What leaves the lake: gold in numbered pages, and a release in which nobody stands out."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.operators.materialize import materialize
from civiclake.operators.ranking import number_in_order
from civiclake.sources.files import write_files

PAGE_ROWS, LEAST_GROUP = 10_000, 5
#: Columns of the release besides period and city.
RELEASED = ["faixa_etaria", "raca_cor", "local_ocorrencia", "aconteceu_outras_vezes", "lesao_autoprovocada", "violencia_fisica", "violencia_psicologica", "violencia_sexual", "numero_envolvidos", "sexo_autor"]


def numbered_pages(gold: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Gold rows, newest first, with their position from 1 and their page.

    Rows of one date are ordered by all other columns, so the pages don't depend on how gold is stored.
    """
    order = [F.desc("data_notificacao"), *(F.asc(c) for c in V.GOLD_COLUMNS if c != "data_notificacao")]
    placed = number_in_order(gold.select(*V.GOLD_COLUMNS), order)
    return placed.select(F.expr(f"(position - 1) div {page_rows} + 1").alias("page"), "position", *V.GOLD_COLUMNS)


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page as the CSV file ``folder/<page>.csv``, its rows in order: (page, path, size_bytes, content_md5).

    A page is small whatever the number of rows, so one task can hold it. Rows become CSV where they
    are read; a page's pieces, each of rows without a gap, are then moved and joined in order, which
    moves far less than the rows do. Pages of an earlier run can't linger if every run gets a folder of its own.
    """
    columns = [c for c in pages.columns if c != "page"]

    def as_csv(rows: pa.Table, header: bool) -> bytes:
        out = io.BytesIO()
        pyarrow.csv.write_csv(rows, out, pyarrow.csv.WriteOptions(include_header=header))
        return out.getvalue()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch]).sort_by("position")
            page, position = rows["page"].to_numpy(), rows["position"].to_numpy()
            cuts = np.flatnonzero((np.diff(page) != 0) | (np.diff(position) != 1)) + 1
            starts = np.array([0, *cuts])
            texts = [as_csv(rows.select(columns).slice(start, end - start), False) for start, end in zip(starts, [*cuts, len(rows)])]
            yield pa.record_batch({"page": page[starts], "position": position[starts], "content": pa.array(texts, pa.binary())})

    header = as_csv(pa.table({c: pa.array([], pa.string()) for c in columns}), True)

    def as_file(parts: pa.Table) -> pa.Table:
        page, content = parts["page"][0].as_py(), b"".join([header, *parts.sort_by("position")["content"].to_pylist()])
        return pa.table({"page": pa.array([page], pa.int64()), "path": [f"{page}.csv"], "content": pa.array([content], pa.binary())})

    parts = pages.mapInArrow(pieces, "page long, position long, content binary")
    return write_files(parts.groupBy("page").applyInArrow(as_file, "page long, path string, content binary"), folder)


def release_levels(gold: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """Every gold row with the coarsest detail it needs: level 1 (month and city), 2 (year and city), 3 (year), or NULL.

    Levels are decided on the counts of the finest groups, so the rows themselves are joined once.
    """
    month, fine = F.date_format("data_notificacao", "yyyy-MM"), ["month", "cod_ibge_cidade", "faixa_etaria", "raca_cor"]
    rows = gold.withColumn("month", month)
    groups = rows.groupBy(*fine).agg(F.count("*").alias("n")).withColumns({"year": F.substring("month", 1, 4), "level": F.when(F.col("n") >= least, 1)})
    groups = materialize(groups)
    for level, key in [(2, ["year", "cod_ibge_cidade", "faixa_etaria", "raca_cor"]), (3, ["year", "faixa_etaria", "raca_cor"])]:
        large = groups.where("level is null").groupBy(*key).agg(F.sum("n").alias("together")).where(F.col("together") >= least)
        same = [F.col(f"g.{c}").eqNullSafe(F.col(f"l.{c}")) for c in key]
        joined = groups.alias("g").join(large.alias("l"), same, "left")
        groups = materialize(joined.select(*(f"g.{c}" for c in [*fine, "n", "year"]), F.coalesce("g.level", F.when(F.col("l.together").isNotNull(), level)).alias("level")))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in fine]
    return rows.alias("r").join(groups.alias("g"), same).select("r.*", "g.level")


def anonymous_release(levels: DataFrame) -> DataFrame:
    """The released rows, as coarse as their level asks for."""
    period = F.when(F.col("level") == 1, F.col("month")).otherwise(F.substring("month", 1, 4))
    city = F.when(F.col("level") < 3, F.col("cod_ibge_cidade"))
    return levels.where("level is not null").select(period.alias("period"), city.alias("cod_ibge_cidade"), *RELEASED)


def check_release(release: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """The release itself; an error if any group in it has fewer than ``least`` rows."""
    small = release.groupBy("period", "cod_ibge_cidade", "faixa_etaria", "raca_cor").agg(F.count("*").alias("n")).where(F.col("n") < least)
    if not small.isEmpty():
        raise ValueError(f"a group of fewer than {least} rows would be published")
    return release


def release_report(levels: DataFrame) -> DataFrame:
    """Rows per level; those without one are withheld."""
    return levels.groupBy("level").agg(F.count("*").alias("rows"))
