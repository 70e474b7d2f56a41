"""Spark session helpers for running the jobs."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def studio_session(app_name: str = "repsheet", master: str | None = None, shuffle_partitions: int | None = None,
                   checkpoint_dir: str | None = None, driver_memory: str | None = None) -> SparkSession:
    """Get or create a session with adaptive execution on and the web UI off.

    On a cluster pass nothing for ``master`` and let the launcher decide; ``checkpoint_dir`` must then name a
    shared folder, because the order-dependent operators cut their lineage there between rounds.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the session's ``spark.checkpoint.dir`` and return it.

    The folder must be shared by all executors (HDFS, object store, or a shared mount). Nothing is invented here:
    a session without the setting is an error, so a job can never checkpoint to a machine-local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if current is not None and not configured:
        return current
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark removes the shuffle files of each job on DataFrames as soon as it has ended.

    For jobs that store their result. A DataFrame that is run again has to shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_test_session(cores: int = 8) -> SparkSession:
    """A local session for tests and examples with its own fresh checkpoint folder."""
    checkpoint = tempfile.mkdtemp(prefix="repsheet-ckpt-")
    os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")
    spark = studio_session(master=f"local[{cores}]", shuffle_partitions=8, checkpoint_dir=checkpoint,
                           driver_memory="8g")
    return spark
