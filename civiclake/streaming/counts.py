"""Monthly notification counts kept current as notification rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from civiclake.functions.parse import parse_date_strict
from civiclake.functions.text import normalize_name
from civiclake.sources.tables import path_exists
from civiclake.streaming.common import read_arrivals, run_batches


def counted_rows(notices: DataFrame) -> DataFrame:
    """Rows that count: a city is given and the date parses. Adds city_key, month, d."""
    d = parse_date_strict(F.col("dt_notific"))
    rows = notices.where(F.col("id_mn_resi").isNotNull()).withColumn("d", d).where(F.col("d").isNotNull())
    return rows.select(
        normalize_name(F.col("id_mn_resi")).alias("city_key"), F.trunc("d", "month").alias("month"), "d", "loaded_at"
    )


def _latest_version(spark: SparkSession, root: str, upto: int) -> str | None:
    """Newest completed version folder ``<root>/v=N`` with N <= ``upto``."""
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and int(name[2:]) <= upto:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
                versions.append(int(name[2:]))
    return f"{root}/v={max(versions)}" if versions else None


def stream_monthly_counts(
    spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Running count per (city_key, month), updated by every batch, late rows included.

    The streaming aggregate keeps the counts in the checkpointed state store and emits
    the updated groups each batch (update mode); each batch then writes the next version
    of the result table, replacing the groups it updated.
    """
    rows = counted_rows(read_arrivals(spark, source, schema, max_files))
    agg = rows.groupBy("city_key", "month").agg(F.count(F.lit(1)).alias("notifications"))

    def handle(updates: DataFrame, batch_id: int) -> None:
        prev = _latest_version(spark, out, batch_id - 1)
        if prev is None:
            merged = updates
        else:
            old = spark.read.parquet(prev)
            merged = old.join(updates.select("city_key", "month"), ["city_key", "month"], "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(f"{out}/v={batch_id}")

    run_batches(agg, handle, checkpoint, output_mode="update")
    latest = _latest_version(spark, out, 1 << 30)
    if latest is None:
        return spark.createDataFrame([], "city_key string, month date, notifications bigint")
    return spark.read.parquet(latest)


def watermarks(rows: DataFrame) -> DataFrame:
    """For each loaded_at, its greatest date ``top`` and ``newest``, the greatest date of all
    strictly earlier ones.

    The running maximum is a two-level prefix scan: per-timestamp maxima, prefix over
    hourly buckets (a small table) and prefix within each bucket, so no global window
    gathers the rows in one task.
    """
    ts = rows.where("loaded_at is not null").groupBy("loaded_at").agg(F.max("d").alias("top"))
    ts = ts.withColumn("bucket", F.date_trunc("hour", F.col("loaded_at").cast("timestamp")))
    buckets = ts.groupBy("bucket").agg(F.max("top").alias("b_max"))
    wb = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("bucket", F.max("b_max").over(wb).alias("before_bucket"))
    wi = Window.partitionBy("bucket").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    ts = ts.withColumn("within", F.max("top").over(wi)).join(buckets, "bucket")
    return ts.select("loaded_at", "top", F.greatest("before_bucket", "within").alias("newest"))


def closing_times(days: DataFrame, tolerance_days: int) -> DataFrame:
    """For each date ``d``, the first loaded_at of any date more than ``tolerance_days`` after it: rows loaded later are late.

    ``days`` has one row for each date, with its first loaded_at, so one task can go through them all.
    """
    later = Window.orderBy(-F.unix_date("d")).rangeBetween(Window.unboundedPreceding, -tolerance_days - 1)
    return days.select("d", F.min("loaded_at").over(later).alias("closed_at"))


def stream_watermarked_counts(
    spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str, max_files: int | None = None,
    tolerance_days: int = 90,
) -> DataFrame:
    """Monthly counts that drop rows more than ``tolerance_days`` behind the newest date seen.

    A row is late against the rows with a strictly earlier loaded_at, of its own batch and of
    all earlier ones; a row without loaded_at is never late. Each version of the result keeps
    the steps at which the newest date rose, at most one per date, so the counts do not depend
    on where the stream is cut into batches, even between rows of one loaded_at.

    All this follows from when each date was first loaded. That is one row per date, however many
    notifications arrive, so the notifications themselves stay in place until they are counted.
    """
    rows = counted_rows(read_arrivals(spark, source, schema, max_files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = _latest_version(spark, out, batch_id - 1)
        batch = batch.persist()
        seen = batch.select("d", "loaded_at")
        if prev:
            steps = spark.read.parquet(f"{out}/steps/{prev.rsplit('/', 1)[1]}")
            seen = seen.unionByName(steps.withColumnRenamed("top", "d"))
        days = seen.groupBy("d").agg(F.min("loaded_at").alias("loaded_at")).persist()
        rises = watermarks(days).where("newest is null or top > newest").select("loaded_at", "top")
        rises.write.mode("overwrite").parquet(f"{out}/steps/v={batch_id}")
        late = F.coalesce(F.col("loaded_at") > F.col("closed_at"), F.lit(False))
        counts = batch.join(F.broadcast(closing_times(days, tolerance_days)), "d").select(
            "city_key", "month", F.when(late, 0).otherwise(1).alias("notifications"), F.when(late, 1).otherwise(0).alias("dropped_late")
        )
        if prev:
            counts = counts.unionByName(spark.read.parquet(prev))
        counts.groupBy("city_key", "month").agg(
            F.sum("notifications").alias("notifications"), F.sum("dropped_late").alias("dropped_late")
        ).write.mode("overwrite").parquet(f"{out}/v={batch_id}")
        days.unpersist()
        batch.unpersist()

    run_batches(rows, handle, checkpoint)
    latest = _latest_version(spark, out, 1 << 30)
    if latest is None:
        return spark.createDataFrame([], "city_key string, month date, notifications bigint, dropped_late bigint")
    return spark.read.parquet(latest)
