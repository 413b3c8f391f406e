"""Session helpers: building a session for local work and finding the shared work folder.

Every job that writes something (streaming checkpoints, landed tables, result snapshots,
reliable DataFrame checkpoints) writes below one root folder.  On a cluster that root is the
shared folder named by ``spark.checkpoint.dir``; the library only reads that setting.  A
private folder is created only for a local session that has none, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "eventide", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect: UTC clock, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.  When neither is
    set and the session is local, a private folder is made and registered as the context's
    checkpoint directory, so ``DataFrame.checkpoint()`` works too.  A cluster session without the
    setting is an error: a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/rdd")
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        # the context dir is <root>/rdd/<uuid>; the work root is two levels up when we made it
        parent = existing.rstrip("/").rsplit("/", 1)[0]
        if parent.endswith("/rdd"):
            return parent[: -len("/rdd")]
        return parent
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="eventide-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its own type."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"
