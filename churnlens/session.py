"""Session settings and the shared output folder.

Jobs that write (reports, exports, conformed tables, streaming state) place
their output under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees it and a lost executor
never loses written data. The folder is read from the session; only local runs
and tests set their own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "churnlens") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Without ``shuffle_partitions`` a local session uses 8, and a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_root(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; set ``default`` only when none is set."""
    root = checkpoint_root(spark)
    if root is None:
        root = default
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder.

    A local-mode session (one machine, so a local folder is visible to every
    task) without a checkpoint folder gets a fresh scratch folder; on a cluster
    a missing setting is an error.
    """
    root = checkpoint_root(spark)
    if root is None and spark.sparkContext.master.startswith("local"):
        root = ensure_checkpoint_root(spark, tempfile.mkdtemp(prefix="churnlens-"))
    if root is None:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs that write need a shared folder visible to all executors"
        )
    return os.path.join(root, "churnlens", *parts)
