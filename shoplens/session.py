"""Session settings and the shared folder that jobs write state into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Windows and days are computed zone-free, but text renderings of instants
    (window labels) follow the session zone, and the shop's metrics are
    defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage (it is fixed when the session starts).  Only a local session
    without the setting gets a fresh private folder; it is registered as the
    context's checkpoint folder, so later calls and ``DataFrame.checkpoint()``
    agree on it.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return context.getCheckpointDir() or root
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running this job")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-checkpoints-"))
    return context.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
