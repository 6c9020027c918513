"""Shared streaming plumbing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.sources.tables import path_exists


def read_arrivals(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files arriving under ``source``, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (a replay replaces it)."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All written micro-batches of ``root`` as one table."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)
