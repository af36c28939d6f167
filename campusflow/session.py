"""Session settings the jobs rely on, and where they keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs.  A JSON object with a repeated key keeps the key's
# last value, which is how the intake feed is read.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Tables split into a few folders are written without sorting their wide rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the JSON typing depends on to ``spark``."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints the jobs write.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared storage.
    Only a local session without that setting gets a folder of its own, and the
    setting is then filled in so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every "
            "executor can reach before running jobs that write tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="campusflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
