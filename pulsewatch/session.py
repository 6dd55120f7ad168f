"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_root(spark: SparkSession) -> str:
    """The folder all jobs of this session may use for intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``, which every executor can
    reach.  When the setting is absent and Spark runs in local mode (tests,
    laptops) a fresh folder is made and registered; on a cluster an absent
    setting is an error, because a machine-local folder would be invisible to
    other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="pulsewatch-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root, for one job run."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "pulsewatch", f"{purpose}-{uuid.uuid4().hex}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_spark(cores: int = 8, shuffle_partitions: int = 8, app: str = "pulsewatch") -> SparkSession:
    """A local session with the settings this package is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
