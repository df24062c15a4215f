"""Session settings and the shared work folder.

All timestamps are instants and every parse or format assumes a UTC session
time zone, so :func:`prepare` pins it. Jobs that write (staging tables,
snapshots, stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. Only a local master may do without that setting and
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the feeds rely on; safe to call repeatedly."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="workflux-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return str(root).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_ready(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the work root; returns the folder.

    From then on the shuffle files of a finished step are deleted at once, so a job of many steps needs the disk of one.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current)
    folder = f"{work_root(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder
