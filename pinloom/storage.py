"""Where jobs keep what they write: checkpoints, sink tables and quarantines.

Every job that writes takes a folder from the caller. When none is given it
uses a fresh folder under the session's ``spark.checkpoint.dir``, which on a
cluster must be a shared file system that every executor and the driver can
reach. Only a local session without that setting gets a local temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="pinloom-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on a shared file system")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{work_root(spark)}/pinloom/{job}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it is missing)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def next_batch(spark: SparkSession, folder: str) -> int:
    """The number after the highest ``batch=N`` folder, so that a new batch never replaces one."""
    numbers = [int(n[6:]) for n in list_names(spark, folder) if n.startswith("batch=") and n[6:].isdigit()]
    return max(numbers, default=-1) + 1
