"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Table ``name`` below ``location``, on any file system that Spark reads."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (as bigint) and ``text`` of ``docs``, so that other columns can't clash with an operator's."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Join ``marks`` to the rows of ``docs`` that they were made for, by ``doc_id`` and, if there, ``version``.

    Returns ``row``, a struct of all columns of ``docs``, and the other columns of ``marks``, null where a row has none.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("_id"), F.xxhash64(
        F.col("text").cast("string")).alias("_version"))
    same = F.col("_id").eqNullSafe(F.col("doc_id"))
    if "version" in marks.columns:
        same = same & (F.col("_version") == F.col("version"))
    return rows.join(marks, same, "left").drop("_id", "_version", "doc_id", "version")
