"""Bronze loaded as landed files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.sources import landed_csv
from civiclake.streaming.common import read_arrivals, read_batches, run_batches, write_batch


def stream_bronze(
    spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Parse each arriving batch of landed files into bronze rows and quarantined files.

    ``source`` holds Parquet files of landed files (dataset, file_name, content, ...).
    Returns the bronze table; quarantined files are under ``<out>/quarantine``.
    """
    rows_root, bad_root = f"{out}/rows", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, bad = landed_csv.parse_notification_files(batch)
        write_batch(rows, rows_root, batch_id)
        write_batch(bad, bad_root, batch_id)

    run_batches(read_arrivals(spark, source, schema, max_files), handle, checkpoint)
    empty = landed_csv.load_bronze_notifications(spark.createDataFrame([], schema))
    return read_batches(spark, rows_root, empty.schema).select(*empty.columns)
