"""Growing tables kept by month, so that a run writes only the months that it changes.

A folder holds rows by month (``rows/month=2025-07``) and the list of months that it speaks for (``months``). The first
folder has the whole table. Each later run writes its own, new folder, with all rows of the months that it changed, and a
table is read from all folders in order: each month from the last one that speaks for it. No file is ever replaced, so
readers of earlier folders are not disturbed, and a failed run leaves nothing behind that is read.

Rows without a date are kept under the month ``undated``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_of(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("undated"))


def _write(df: DataFrame, months: DataFrame, folder: str) -> None:
    # rebalancing gives a month few files, but splits a large one
    df.hint("rebalance", "month").write.partitionBy("month").mode("errorifexists").parquet(f"{folder}/rows")
    months.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/months")  # last, as the mark of a finished run


def write_by_month(df: DataFrame, date: Column, folder: str) -> None:
    """Write the whole of ``df`` to the new ``folder``, by the month of ``date``."""
    rows = df.withColumn("month", month_of(date))
    _write(rows, rows.select("month").distinct(), folder)


def read_by_month(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """The table as it stands after the runs that wrote ``folders``, given in order; has the column ``month``.

    A filter on ``month`` reaches the scan, which then opens only the files of these months.

    :param schema: the table's columns, without ``month``.
    """
    taken, out = set(), None
    for folder in reversed(folders):
        months = {r.month for r in spark.read.schema("month string").parquet(f"{folder}/months").collect()} - taken
        taken |= months  # as many as the table has months
        rows = spark.read.schema(f"{schema}, month string").parquet(f"{folder}/rows").filter(F.col("month").isin(sorted(months)))
        out = rows if out is None else out.unionByName(rows)
    return out


def write_changed_months(table: DataFrame, key: str, date: Column, gone: DataFrame, new: DataFrame, folder: str) -> list[str]:
    """Replace rows of ``table`` and write only the months that this changes to the new ``folder``.

    :param table: what ``read_by_month`` returned.
    :param gone: values of ``key`` whose rows go; keys that the table lacks and nulls are ignored.
    :param new: rows to add, with the table's columns (``month`` is derived). To edit a row, give its key in ``gone`` too.
    :return: the changed months, in order. Without any, the folder holds no rows and changes nothing.
    """
    gone = gone.select(key).distinct()
    new = new.withColumn("month", month_of(date)).select(table.columns)
    changed = table.select(key, "month").join(gone, key, "left_semi").select("month").union(new.select("month")).distinct()
    months = sorted(r.month for r in changed.collect())  # as many as the table has months
    rows = table.filter(F.col("month").isin(months)).join(gone, key, "left_anti").select(table.columns).unionByName(new)
    _write(rows, table.sparkSession.createDataFrame([(m,) for m in months], "month string"), folder)
    return months
