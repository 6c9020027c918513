"""Cut lineage by writing an intermediate result once to the shared checkpoint folder.

``DataFrame.checkpoint()`` runs the plan once to fill the RDD and again to write the
checkpoint files. Writing Parquet into the checkpoint folder and reading it back computes
the plan once, keeps column statistics for the optimizer, and survives the loss of any
executor, since the files live in shared storage. Zstandard takes far less of that storage than
the default for token ids and texts. What the plan shuffled is removed from the executors' disks
as soon as the result is written, rather than when the driver next collects garbage. Where only
the last of several tables is needed further on, ``materialize_last`` removes the others.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from civiclake.session import ensure_checkpoint_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = Lock()
_writing: dict[SparkSession, tuple[int, str]] = {}
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run in here remove their shuffle files at their end; the last of several threads restores the setting."""
    with _lock:
        writers, before = _writing.get(spark) or (0, spark.conf.get(CLEANUP, "false"))
        _writing[spark] = writers + 1, before
        spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            writers, before = _writing.pop(spark)
            if writers > 1:
                _writing[spark] = writers - 1, before
            else:
                spark.conf.set(CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and return it read back."""
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "civiclake-materialized", uuid.uuid4().hex)
    with _shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    return spark.read.parquet(path)


def materialize_last(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize what ``compute`` returns, then remove the tables that it materialized on the way.

    Nothing else may still read those tables.
    """
    context, steps = copy_context(), []
    context.run(_steps.set, steps)
    df = context.run(compute)
    last = materialize(df)
    for path in steps:
        _remove(df.sparkSession, path)
    return last


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
