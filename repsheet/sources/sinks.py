"""Sinks: writing changed tables to a new folder and exporting report rows.

A run writes to the folder it is given, or to a new one below ``spark.repsheet.output.dir`` (where that is unset, below
the shared checkpoint folder). A table that a run changes is written whole under its name. Rows that a run only adds are
written alone, as ``<table>_added``, so that booking a day's sessions never copies the whole history.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from repsheet.session import ensure_checkpoint_dir
from repsheet.sources.tables import Tables


def run_folder(spark: SparkSession, job: str, output: str | None = None) -> str:
    """``output``, or the path of a new folder for one run of ``job``."""
    if output:
        return output
    root = spark.conf.get("spark.repsheet.output.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{job}-{uuid.uuid4().hex}")


def write_run(spark: SparkSession, job: str, output: str | None, **frames: DataFrame) -> str:
    """Write each frame as a Parquet folder of its name below the run's folder, and return that folder."""
    folder = run_folder(spark, job, output)
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))
    return folder


def write_tables(t: Tables, location: str, outbox: DataFrame | None = None, only: list[str] | None = None) -> None:
    """Write every table (or those in ``only``) below ``location``, one Parquet folder per table.

    ``location`` must be a new folder: the job never overwrites its input. Each table is written whole by one
    Spark job, so a failed task is retried by Spark and a failed job leaves no table half-replaced in the inputs.
    """
    for name in only or t.names():
        getattr(t, name).write.mode("errorifexists").parquet(os.path.join(location, name))
    if outbox is not None:
        outbox.write.mode("errorifexists").parquet(os.path.join(location, "outbox"))


def export_report(df: DataFrame, path: str) -> None:
    """Emit report rows as JSON lines."""
    df.write.mode("errorifexists").json(path)
