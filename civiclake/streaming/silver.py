"""Silver kept current as bronze rows arrive, instead of a full daily rebuild."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake import vocabulary as V
from civiclake.operators.materialize import materialize
from civiclake.plans import notifications
from civiclake.plans.names import match_city_names
from civiclake.sources.tables import path_exists
from civiclake.streaming.common import read_arrivals, read_batches, run_batches, write_batch


def population_fingerprint(population: DataFrame) -> str:
    """Row count and an order-independent hash sum of the population table."""
    row = population.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*population.columns).cast("decimal(38,0)"))).first()
    return json.dumps([int(row[0]), str(row[1])])


def stream_silver(
    spark: SparkSession, source: str, schema: StructType, population: DataFrame, out: str, max_files: int | None = None
) -> DataFrame:
    """Apply the silver rules to each arriving batch and append survivors (and rejects).

    Output folders and the checkpoint are kept per population fingerprint, so a changed
    population table starts a fresh generation that rebuilds silver from the whole stream.
    """
    fp = population_fingerprint(population)
    gen = f"{out}/generation={hashlib.md5(fp.encode()).hexdigest()[:16]}"
    rows_root, bad_root = f"{gen}/silver", f"{gen}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only the small table of city matches is stored; the batch is split into the rows
        # silver keeps and the rejects with their first failing rule as it is read.
        matches = materialize(match_city_names(batch, population))
        annotated = notifications.annotated_notices(batch, population, matches)
        write_batch(notifications.silver_from_annotated(annotated), rows_root, batch_id)
        write_batch(notifications.rejected_from_annotated(annotated, batch.columns), bad_root, batch_id)

    run_batches(read_arrivals(spark, source, schema, max_files), handle, f"{gen}/checkpoint")
    no_matches = spark.createDataFrame([], "id_mn_resi string, match string")
    empty = notifications.silver_from_annotated(notifications.annotated_notices(spark.createDataFrame([], schema), population, no_matches))
    if not path_exists(spark, rows_root):
        return empty
    return read_batches(spark, rows_root, empty.schema).select(*V.SILVER_COLUMNS)
