"""Session settings the jobs rely on: the shared work folder and the session time zone."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given, since intermediate tables written there are
    read by every executor.  Only a local-mode session without the setting gets a fresh
    folder of its own, which is then also registered as the checkpoint folder.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} must name a folder shared by the cluster; none is set"
        )
    value = tempfile.mkdtemp(prefix="shardex-")
    spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base + "/rdd-checkpoints")
    return base


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")
