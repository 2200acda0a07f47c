"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "keyloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution coalesces small shuffles and splits skewed partitions;
    the session time zone is pinned to UTC so rendered timestamps are stable.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, landed tables and stream state.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` and must
    be visible to every executor.  Only when the session names none (a local
    session in tests) is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root and (sc.master.startswith("local-cluster") or not sc.master.startswith("local")):
        raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="keyloom-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.removeprefix("file:")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    root = work_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def table_path(base_dir: str, name: str) -> str:
    """Path of a named parquet table inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")
