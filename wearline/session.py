"""Session settings and the shared scratch folder.

Intermediate tables that cut lineage (checkpoints, curated snapshots,
streaming progress) must live on storage every executor can reach.  The
cluster names that folder in ``spark.checkpoint.dir``; the library reads it
from the session and only falls back to a private folder when nothing is
configured, which is the case in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wearline", driver_memory: str | None = None
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE stays on so that partition counts follow the data and skewed joins
    are split at run time.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set on the session if it was unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="wearline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wearline/{purpose}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """A path without a ``file:`` scheme, for Python-side file checks."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def checkpoint_clustered(df):
    """Materialise ``df`` in the shared checkpoint folder, keeping its hash
    clustering so that later windows and joins on the same keys need no
    new shuffle.

    Adaptive execution reports an unknown partitioning for its plans, which
    would make the checkpoint forget the clustering; it is switched off
    for this one materialisation only.  The clustering key must already be
    free of hot values (the chunked unit key is).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(key, previous)
