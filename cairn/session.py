"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cairn")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder on this
    machine; on a cluster the setting is required, since a machine-local
    folder is not visible to the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="cairn-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for ``purpose`` under the shared work folder."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stable_dir(spark: SparkSession, setting: str, kind: str, name: str, source: str) -> str:
    """A folder that is the same on every run for (``name``, ``source``), so a rerun finds
    what an earlier run stored: under the folder named by ``setting`` when set, else
    under ``<shared work folder>/<kind>``."""
    base = spark.conf.get(setting, None) or os.path.join(shared_root(spark), kind)
    key = hashlib.md5(source.encode()).hexdigest()[:10]
    return os.path.join(base, f"{name}-{key}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    shared_root(spark)
