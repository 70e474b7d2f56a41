"""Choosing documents that resemble a target text, by importance resampling.

Texts are sets of hashed n-grams: words, runs of punctuation, and one n-gram that stands for many words said twice in a row.
Two generative models say how likely a document has each n-gram: one from labelled documents of the wanted kind, one
from all documents. The log-ratio of the two, summed over a document, is its importance weight. Only n-grams that the
target avoids beyond chance count, so that no document outweighs others, or falls behind them, by being long or by rare
words. The limit between alike and unlike is fitted on labelled documents kept out of the target model.
Documents are then drawn without replacement in proportion to their weights: each log-weight gets Gumbel noise, and the k largest are the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repsheet.llm.tables import corpus_table, texts_of
from repsheet.llm.words import BYTE_CODES, LOWER, MARKS, slices, words
from repsheet.operators.ranges import checkpointed

BUCKETS = 1 << 20
LABELLED = 20_000  # most labelled documents that the target model and the limit are fitted on, of each kind
HELD = 5  # one wanted document in so many is kept out of the target model, for the limit
PRIOR = 2.0  # documents credited with an n-gram in both models, so that rare ones say little
PRIOR_SHARE = 0.001  # the same as a share of the target, if more: copies of one document make its words look avoided
MARGIN = 0.7  # log-ratios up to this are taken for chance
CHANCE = 1e-3  # odds at which an n-gram may be so rare in the target by chance and still count
STUTTER = 10  # a text has many if more than one word in so many repeats the one before
SHARPNESS = 8.0
FINE = 4096  # steps in which the k-th largest key is searched


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the distinct n-grams of each text, and the text that each belongs to."""
    found = words(texts, MARKS)
    hashes, owner = found.hashes(BYTE_CODES[LOWER]), found.owner()
    again = owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])]
    repeats = np.bincount(again, minlength=len(texts))
    again = np.flatnonzero((repeats > 2) & (repeats * STUTTER > found.counts()))
    buckets = np.append((hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64), np.zeros(len(again), np.int64))
    both = np.unique(np.append(owner, again) * BUCKETS + buckets)
    return both % BUCKETS, both // BUCKETS


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch):
            bucket, owner = ngrams(part["text"])
            every += np.bincount(bucket, minlength=BUCKETS)
            wanted = part["wanted"].to_numpy(zero_copy_only=False).astype(bool)
            if wanted.any():
                target += np.bincount(bucket[wanted[owner]], minlength=BUCKETS)
    some = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(every[some]), pa.array(target[some])], ["bucket", "every", "target"])


def _labelled(labels: DataFrame, wanted: Column, most: int) -> DataFrame:
    """The same ``most`` labelled ids on each run, drawn evenly."""
    ids = labels.filter(wanted & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def log_ratios(every: np.ndarray, target: np.ndarray, prior: float, margin: float = MARGIN) -> np.ndarray:
    """Log-ratios of n-grams found in ``every`` documents, ``target`` of which are wanted; 0 if that may be chance."""
    share = target.sum() / max(1.0, every.sum())
    usual, rest = every * share, every - target
    with np.errstate(divide="ignore", invalid="ignore"):
        # Chernoff's bound on the odds of so few wanted documents among all that have the n-gram
        odds = np.where(target > 0, target * np.log(usual / target), 0) + np.where(rest > 0, rest * np.log((every - usual) / rest), 0)
    rare = (target < usual) & (odds < np.log(CHANCE))
    return np.where(rare, np.minimum(0, np.log((target + prior) / (usual + prior)) + margin), 0).astype(np.float32)


def fit_ratios(docs: DataFrame, target_ids: DataFrame, prior: float = PRIOR, margin: float = MARGIN) -> np.ndarray:
    """For each bucket, the log-ratio of its probability in the target model and in the model of all documents."""
    chosen = F.broadcast(target_ids.select(F.col("doc_id").alias("_target")))  # at most LABELLED ids
    marked = texts_of(docs).join(chosen, F.col("doc_id") == F.col("_target"), "left").select(
        "text", F.col("_target").isNotNull().alias("wanted"))
    counts = marked.mapInArrow(_counts, "bucket int, every bigint, target bigint").groupBy("bucket").agg(
        F.sum("every").alias("every"), F.sum("target").alias("target")).toArrow()  # a row for each bucket
    every, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    every[counts["bucket"].to_numpy()] = counts["every"].to_numpy()
    target[counts["bucket"].to_numpy()] = counts["target"].to_numpy()
    return log_ratios(every, target, max(prior, PRIOR_SHARE * target_ids.count()), margin)


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``log_weight`` of each row; 0 for a text without words."""
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                bucket, owner = ngrams(part["text"])
                sums = np.bincount(owner, model.value[bucket], part.num_rows)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["version"], pa.array(sums)], ["doc_id", "version", "log_weight"])

    return texts_of(docs).withColumn("version", F.xxhash64("text")).mapInArrow(
        scores, "doc_id bigint, version bigint, log_weight double")


def fit_limit(weighed: DataFrame, good_ids: DataFrame, bad_ids: DataFrame, each: int = 1) -> float:
    """The log-weight that best parts labelled good documents from bad ones; errors of either kind count alike.

    :param each: how many good documents each of ``good_ids`` stands for.
    """
    ids = F.broadcast(good_ids.withColumn("good", F.lit(1)).union(bad_ids.withColumn("good", F.lit(0))))
    rows = weighed.join(ids, "doc_id").select("log_weight", "good").toArrow()  # at most twice LABELLED
    score, good = rows["log_weight"].to_numpy(), rows["good"].to_numpy()
    if good.all() or not good.any():
        return -1e9  # nothing to part
    order = np.argsort(score, kind="stable")
    score, good = score[order], good[order]
    # rejecting the first i documents
    wrong = np.append(0, each * np.cumsum(good)) + np.append(np.cumsum((1 - good)[::-1])[::-1], 0)
    i = len(wrong) - 1 - int(wrong[::-1].argmin())
    return float(score[0] - 1 if i == 0 else score[-1] + 1 if i == len(score) else (score[i - 1] + score[i]) / 2)


def gumbel_top(weighed: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """Draw ``k`` rows without replacement in proportion to ``exp(log_weight)``; adds their ``key``.

    The noise is a function of the row, so that a rerun draws the same sample. The k-th largest key is found by
    counting keys in ever finer steps, not by sorting all rows in one place.
    """
    even = (F.pmod(F.xxhash64("doc_id", "version", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = checkpointed(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(even))))
    low, high, total = keyed.agg(F.min("key"), F.max("key"), F.count("*")).first()
    if k >= total:
        return keyed
    if k <= 0:
        return keyed.limit(0)
    above = 0  # rows known to be in the sample: those above ``high``
    while high > low:
        width = (high - low) / FINE
        step = F.least(F.floor((F.col("key") - low) / width), F.lit(FINE - 1))
        counts = dict(keyed.filter(F.col("key").between(low, high)).groupBy(step.alias("step")).count().collect())
        for at in range(FINE - 1, -1, -1):
            if above + counts.get(at, 0) >= k:
                break
            above += counts.get(at, 0)
        inside = keyed.filter(F.col("key").between(low, high) & (step == at))
        if counts[at] <= FINE:
            last = inside.orderBy(F.desc("key")).limit(k - above).collect()[-1]
            return keyed.filter(F.col("key") >= last["key"])  # equal keys are equal rows
        low, high = inside.agg(F.min("key"), F.max("key")).first()
    return keyed.filter(F.col("key") >= high)


def quality_sample(docs: DataFrame, labels: DataFrame, most: int = LABELLED, sharpness: float = SHARPNESS) -> DataFrame:
    """Draw as many documents as resemble the labelled good ones.

    The target are documents labelled good and not toxic. A limit that parts those kept out of the target model from the
    other labelled documents is fitted to the weights; documents above it are all equally likely, and those below it fall off with ``sharpness``.

    :param docs: has ``doc_id`` and ``text``; other columns are ignored.
    :param labels: ``doc_id``, ``quality`` (1: good) and ``toxic`` (1: toxic); rows with a null in any are ignored.
        Without labels of both kinds, all documents are drawn.
    :param most: how many documents of each kind the models are fitted on.
    :return: the documents drawn: ``doc_id``, ``version`` (``xxhash64`` of the text), ``log_weight`` and ``key``. A text
        without words has nothing against it. Repeated rows are drawn or left together.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    good_ids, bad_ids = checkpointed(_labelled(labels, good, most)), checkpointed(_labelled(labels, ~good, most))
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(HELD)) == 0
    weighed = checkpointed(weigh(docs, fit_ratios(docs, good_ids.filter(~held))))
    limit = fit_limit(weighed, good_ids.filter(held), bad_ids, HELD)
    k = weighed.filter(F.col("log_weight") >= limit).count()
    return gumbel_top(weighed.withColumn("log_weight", sharpness * F.least(F.lit(0.0), F.col("log_weight") - limit)), k)


def quality_resample(spark: SparkSession, location: str) -> DataFrame:
    """The documents worth training on: a sample of all, drawn to resemble those labelled good and not toxic."""
    drawn = quality_sample(corpus_table(spark, location, "documents"), corpus_table(spark, location, "labels"))
    return drawn.select("doc_id", "log_weight", "key")
