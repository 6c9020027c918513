"""The scheduled end-to-end refresh: landing, then bronze, silver and gold in order.

Every layer is rebuilt in full from the one before it, so corrected files and files that
are no longer listed still flow through. A layer is written to its own folder and marked
done only after the write succeeded; a failed layer stops the refresh and leaves the later
layers as they were, and running the refresh again continues with that layer, from the same
landing run; only a refresh that reached gold is followed by a new landing run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.plans import landing, notifications
from civiclake.sources import landed_csv
from civiclake.sources.tables import path_exists


def refresh_layers(
    spark: SparkSession,
    root: str,
    manifests: DataFrame,
    fetches: DataFrame,
    initial_store: DataFrame,
    initial_state: DataFrame,
    population: DataFrame,
    run_at: datetime | None = None,
) -> DataFrame:
    """Run the landing step, then rebuild bronze, silver (with its quarantine) and gold.

    If the last refresh under `root` stopped before gold was written, finish that one instead.
    Returns the gold table as written.
    """
    last = landing.read_pointer(spark, root)
    if last is None or path_exists(spark, f"{root}/layers/{last['run']}/gold/_SUCCESS"):
        landing.run_landing(spark, root, manifests, fetches, initial_store, initial_state, run_at)
    run = landing.read_pointer(spark, root)["run"]
    store = landing.published_store(spark, root)

    def layer(name: str, build) -> DataFrame:
        path = f"{root}/layers/{run}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    bronze = layer("bronze", lambda: landed_csv.parse_notification_files(store)[0])
    layer("bronze_quarantine", lambda: landed_csv.parse_notification_files(store)[1])
    notices = bronze.select(*V.NOTICE_FIELDS)
    silver = layer("silver", lambda: notifications.build_silver(notices, population))
    layer(
        "silver_quarantine",
        lambda: notifications.quarantine_rejected(
            bronze.select(*V.NOTICE_FIELDS, "dataset", "file_name", "line_no"), population
        ),
    )
    gold = layer("gold", lambda: notifications.gold_from_silver(silver))
    return gold.select(*V.GOLD_COLUMNS)
