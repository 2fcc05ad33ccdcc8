"""Session helpers: the shared work folder and the settings the jobs are designed for."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on at scale. Adaptive execution re-plans joins from
# measured sizes (a side is broadcast only after its real size is known), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables and checkpoints written by jobs.

    The folder is the cluster's ``spark.checkpoint.dir``. When it is unset and the
    session runs in local mode, a fresh local folder is created and registered as the
    checkpoint directory; on a cluster an unset folder is an error, because a
    machine-local path would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a unique child folder; write beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tabml-work-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
