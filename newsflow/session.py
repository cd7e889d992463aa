"""Session helpers: a sensible local session and shared scratch folders.

Jobs that write intermediate or exported data need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; the
helpers here read it from the running session and only fall back to a fresh
local folder when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "newsflow", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch output.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one set on the
    SparkContext).  Only when none is configured is a new local folder created and
    registered, which is what local runs and tests want.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="newsflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/newsflow-{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with the os module."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
