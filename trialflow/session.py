"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "16g", **conf
) -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE and no UI.

    On a cluster, pass the cluster master and a larger ``shuffle_partitions``
    (AQE coalesces small partitions and splits skewed ones at run time).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("trialflow")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder).  Only a local-mode session without that setting gets a fresh
    scratch folder of its own; on a cluster a machine-local folder would not
    survive the loss of an executor, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS or an object store) before running jobs that store tables"
            )
        root = tempfile.mkdtemp(prefix="trialflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/trialflow/{name}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession | None = None) -> str:
    spark = spark or SparkSession.active()
    return spark.conf.get("spark.sql.session.timeZone", "UTC")
