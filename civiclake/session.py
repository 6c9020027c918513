"""Session defaults and shared storage locations."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC wall clock for timestamp arithmetic,
# adaptive execution for runtime join selection, partition coalescing and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Session key naming the shared folder where jobs keep tables, landed files and
# streaming checkpoints. When unset, a folder under spark.checkpoint.dir is used.
WORKSPACE_KEY = "spark.civiclake.workspace"


def build_session(master: str | None = None, app: str = "civiclake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults; extra settings win."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder; a local session without one gets a local folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = os.path.join(os.environ.get("TMPDIR", "/tmp"), "civiclake-checkpoints")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def workspace(spark: SparkSession, *parts: str) -> str:
    """Shared folder for the outputs of a job: the session's workspace key, else the checkpoint folder."""
    base = spark.conf.get(WORKSPACE_KEY, None)
    if not base:
        base = os.path.join(ensure_checkpoint_dir(spark), "civiclake")
    return os.path.join(base, *parts)


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the workspace, for a run that must not see older output."""
    return workspace(spark, *parts, uuid.uuid4().hex)
