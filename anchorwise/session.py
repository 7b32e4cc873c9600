"""Spark session settings the library relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library expects; all are standard Spark options.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files once nothing references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "anchorwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings.

    In local mode the driver JVM is also the only executor, so it gets a
    larger heap than Spark's 1 GB default.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", "8g")
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and cut lineage there, so the folder must
    be visible to every executor.  The setting is read from the session and
    never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write intermediate tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        return fallback


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/anchorwise-{label}-{uuid.uuid4().hex[:12]}"
