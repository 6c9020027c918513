import time
from pathlib import Path

from pyspark.sql import functions as F

from civiclake.operators.materialize import CLEANUP, materialize, materialize_last
from civiclake.session import ensure_checkpoint_dir


def shuffle_files(spark):
    """The shuffle files of the session's own block manager."""
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in manager.localDirs() for f in Path(str(folder)).rglob("shuffle_*.data")}


def test_stored_tables_leave_no_shuffle_files(spark):
    earlier, before = shuffle_files(spark), spark.conf.get(CLEANUP)
    stored = materialize(spark.range(10_000).repartition(4, "id").groupBy((F.col("id") % 7).alias("k")).count())
    until = time.monotonic() + 10
    while shuffle_files(spark) - earlier and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - earlier
    assert stored.count() == 7 and spark.conf.get(CLEANUP) == before


def stored_tables(spark):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    return {f.name for f in Path(folder, "civiclake-materialized").glob("*")}


def test_only_the_last_table_stays(spark):
    kept = materialize(spark.range(10))
    earlier = stored_tables(spark)

    def compute():
        inner = materialize_last(lambda: materialize(kept.where("id > 2")).where("id > 3"))
        return materialize(inner.where("id > 4")).where("id > 5")

    last = materialize_last(compute)
    assert len(stored_tables(spark) - earlier) == 1 and earlier <= stored_tables(spark)
    assert sorted(r.id for r in last.collect()) == [6, 7, 8, 9] and kept.count() == 10
