"""Session helpers: the shared work folder and the fixed session settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(
    master: str | None = None, app_name: str = "tierline", driver_memory: str | None = None
) -> SparkSession:
    """Build or fetch a session with the settings the library relies on.

    Timestamps are handled as TIMESTAMP_NTZ, so the session zone only matters
    for conversions; UTC keeps them stable.  Adaptive execution re-plans joins
    and splits skewed shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  When neither is set, a folder in the session's warehouse, which
    all executors share, becomes the checkpoint directory; a local session gets
    a fresh temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local":
            folder = tempfile.mkdtemp(prefix="tierline-")
        else:
            folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/tierline-checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A folder of its own under the shared folder for one job run."""
    return f"{shared_folder(spark)}/tierline/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
