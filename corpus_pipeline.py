"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes all documents that the one before it kept. Its result is written as Parquet to the folder that the
cluster shares (``spark.checkpoint.dir``) and read again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repsheet.llm.decontamination import find_leaks
from repsheet.llm.lines import find_shared_lines, without_lines
from repsheet.llm.mixing import lay_out, mix_sources, mixed_texts
from repsheet.llm.neardup import near_duplicates
from repsheet.llm.resampling import quality_sample
from repsheet.llm.tables import corpus_table, with_marks
from repsheet.operators.ranges import checkpointed
from repsheet.session import ensure_checkpoint_dir, shuffle_files_removed

SIMILAR = 80  # per cent of shingles in common from which on documents are near duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good and not toxic. Repeated rows stay or go together."""
    drawn = quality_sample(docs, corpus_table(spark, sf_dir, "labels")).select("doc_id", "version", F.lit(True).alias("drawn"))
    return with_marks(docs, drawn.distinct()).filter("drawn").select("row.*")


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those left without any word are dropped.

    Documents that were null or empty before stay as they are, as do those without an id. Equal rows lose the same lines.
    """
    left = without_lines(F.col("row.text"), F.col("gone"))
    cut = with_marks(docs, find_shared_lines(docs)).withColumn("left", left).filter(
        F.col("gone").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("left"), "n_chars": F.when(F.col("gone").isNull(), F.col("row.n_chars")).otherwise(F.length("left"))}
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once; and all without an id."""
    kept = near_duplicates(docs, SIMILAR).filter("kept AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("first")).distinct()
    rows = with_marks(docs.filter("doc_id IS NOT NULL"), kept).filter("first")
    once = Window.partitionBy("row.doc_id").orderBy(F.xxhash64("row.text"))
    return rows.withColumn("n", F.row_number().over(once)).filter("n = 1").select("row.*").union(docs.filter("doc_id IS NULL"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Rows without text or id stay; repeated rows go together."""
    leaks = find_leaks(docs, corpus_table(spark, sf_dir, "benchmark")).select("doc_id", F.lit(True).alias("leaked")).distinct()
    return with_marks(docs, leaks).filter("leaked IS NULL").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training text, by shard and slot, with the documents that each piece comes from.

    Documents without words give nothing; repeated rows are mixed like others, and those without a source are one source.
    """
    return mixed_texts(docs, mix_sources(checkpointed(lay_out(docs))))


STAGES = [
    ("quality", keep_good),
    ("shared lines", cut_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/pipeline-{uuid.uuid4()}"
    docs = corpus_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, sf_dir)
        with shuffle_files_removed(spark):
            kept.select("*").write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
