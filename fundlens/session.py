"""Session helpers: a configured local session and a shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fundlens job relies on: adaptive execution for runtime
# re-planning (skew splits, partition coalescing) and the UI kept off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "fundlens") -> SparkSession:
    """A local session with the settings the library expects."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is used as is. Only
    when it is unset (a local session or a test) does the session get a fresh
    folder, which it keeps, so checkpoints and work tables always have a home.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fundlens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    path = os.path.join(checkpoint_root(spark), "fundlens-work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def report_dir(spark: SparkSession, name: str) -> str:
    """The folder under the checkpoint root where all runs of one report publish."""
    return os.path.join(checkpoint_root(spark), "fundlens-reports", name)
