"""Session helpers: a local builder for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution for runtime re-planning
# (coalescing small shuffles, splitting skewed join partitions, switching to a
# broadcast join once a side's real size is known) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "cohortkit",
                  extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and their default outputs below it, so that
    every executor and a restarted driver can read them back.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "(for example an HDFS or object-store path)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame ``checkpoint()`` has a reliable folder, and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def default_output(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output: ``<checkpoint dir>/cohortkit/<name>-<random>``."""
    return f"{checkpoint_root(spark)}/cohortkit/{name}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/cohortkit/scratch/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{table}.parquet"
