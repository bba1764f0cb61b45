"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from runtime sizes
# (broadcasting only sides that turn out small) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep tables and state under it.

    The folder must be visible to every executor (HDFS, object store or a shared mount), so a
    lost executor never takes written data with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a remote (Spark Connect) session exposes no SparkContext
            root = None
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session: its own disk is the shared folder.
        root = tempfile.mkdtemp(prefix="pitlane-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/pitlane-{label}-{uuid.uuid4().hex[:12]}"


def run_clock() -> datetime:
    """One timestamp for a whole run, used for ingestion and audit stamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared work root, and return that root."""
    root = work_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:  # a remote (Spark Connect) session checkpoints through its server's setting
        pass
    return root
