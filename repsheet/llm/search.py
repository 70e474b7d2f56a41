"""Exact top-k search by BM25 over sharded inverted indexes with block-max pruning.

Documents are indexed in shards, where they lie. Document frequencies and the mean length are those of the whole corpus,
so scores from different shards compare, and the best k of all shards' best k are exact.

A part of the documents is searched first, then ever larger ones. The k-th best score of a query so far is a threshold for
those that follow, so that each part returns only a few documents for a query, however many shards it has.

In a shard, queries first add up their rarer terms. A query goes on only if the largest scores that its frequent terms reach
in some block of 64 documents could lift one to the threshold. Those left are scored by one product of matrices in single
precision, and the documents that may be among the best are then scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repsheet.llm.tables import corpus_table, texts_of
from repsheet.llm.words import BYTE_CODES, LETTERS, LOWER, slices, words
from repsheet.operators.ranges import checkpointed

K1, B = 1.2, 0.75
TOP = 10
SHARD_WORDS = 3_000_000
BLOCK = 64
FREQUENT = 0.05  # share of a shard's documents from which on a term's scores are kept as a full row
CELLS = 2_000_000  # scores of queries that are added up together
ROUNDED = 0.998  # what is left of a score at least, whatever single precision takes from it
GROWTH = 4  # how many times as many documents have been searched after each further part
QUERY_TERMS = 4_000_000  # of the queries that are sent to all shards at once; 12 bytes each


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = words(texts, LETTERS)
    return found.hashes(BYTE_CODES[LOWER]), found.owner(), found.counts()


def _distinct(terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.append(True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])) if len(terms) else np.zeros(0, bool)
    return terms[new], owner[new]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each term; the row of term 0 has the number of documents, and of all words as ``words``."""
    for batch in batches:
        gathered, length, n = [], 0, 0
        for part in slices(batch):
            terms, owner, counts = _terms(part["text"])
            gathered.append(_distinct(terms, owner)[0])
            length, n = length + int(counts.sum()), n + part.num_rows
        if n:
            terms, df = np.unique(np.concatenate(gathered), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, np.uint64(0)).view(np.int64)), pa.array(np.append(df, n)),
                                              pa.array(np.append(np.zeros_like(df), length))], ["term", "n", "words"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            terms, owner = _distinct(*_terms(part["text"])[:2])
            yield pa.RecordBatch.from_arrays([part["query_id"].take(pa.array(owner)), pa.array(terms.view(np.int64))], ["query_id", "term"])


@dataclass
class Queries:
    """Some queries: ``ids``, the numbers of their terms (``first[i]:first[i + 1]`` of ``at``) in ``terms``, and weights."""

    ids: np.ndarray
    first: np.ndarray
    at: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    mean: float


class Shard:
    """An inverted index of some documents, for the terms of some queries."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, owner: np.ndarray, counts: np.ndarray, queries: Queries):
        self.ids, self.n = ids, len(ids)
        place = np.searchsorted(queries.terms, terms).astype(np.int64)
        place[place == len(queries.terms)] = 0
        wanted = queries.terms[place] == terms
        pairs, times = np.unique(place[wanted] * self.n + owner[wanted], return_counts=True)
        term, self.docs = pairs // self.n, (pairs % self.n).astype(np.int32)
        self.score = times * (K1 + 1) / (times + K1 * (1 - B + B * counts[self.docs] / queries.mean))
        self.begin = np.searchsorted(term, np.arange(len(queries.terms) + 1))
        size = np.diff(self.begin)
        frequent = np.flatnonzero(size > max(16, FREQUENT * self.n))
        self.row = np.full(len(size), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.full = np.zeros((len(frequent), -(-self.n // BLOCK) * BLOCK))
        for i, t in enumerate(frequent):
            part = slice(self.begin[t], self.begin[t + 1])
            self.full[i, self.docs[part]] = self.score[part]
        self.blocks = self.full.reshape(len(frequent), -(-self.n // BLOCK), BLOCK).max(2)
        self.rough = self.full.astype(np.float32)

    def search(self, queries: Queries, k: int, floor: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Queries by number, each with its ``k`` best documents that score above 0 and at least its ``floor``, and their scores.

        Queries are scored together, as many as fit ``CELLS``. Those that find nothing are left out.
        """
        owner = np.repeat(np.arange(len(queries.ids)), np.diff(queries.first))
        row, size = self.row[queries.at], np.diff(self.begin)[queries.at] * (self.row[queries.at] < 0)
        width = self.blocks.shape[1] * BLOCK
        groups = np.cumsum(np.bincount(owner, size, len(queries.ids)) + width) // CELLS
        ends = [*np.flatnonzero(np.diff(groups)) + 1, len(queries.ids)]
        for start, end in zip([0, *ends], ends):
            part = slice(queries.first[start], queries.first[end])
            weights, own, often = queries.weights[queries.at[part]], owner[part] - start, row[part] >= 0
            count = size[part][~often]
            last = np.cumsum(count)
            which = np.repeat(self.begin[queries.at[part][~often]] - last + count, count) + np.arange(count.sum())
            total = np.bincount(np.repeat(own[~often] * width, count) + self.docs[which], self.score[which] * np.repeat(
                weights[~often], count), (end - start) * width).reshape(end - start, width)
            asked = np.zeros((end - start, len(self.full)))
            asked[own[often], row[part][often]] = weights[often]
            most = (total.reshape(end - start, -1, BLOCK).max(2) + asked @ self.blocks).max(1)
            alive = np.flatnonzero(most >= floor[start:end] * ROUNDED)
            about = total[alive] + asked[alive].astype(np.float32) @ self.rough
            for i, scores in zip(alive, about[:, :self.n]):
                near = np.flatnonzero(scores >= max(floor[start + i] * ROUNDED, 1e-12))
                if len(near) > k:
                    near = near[scores[near] >= np.partition(scores[near], -k)[-k] * ROUNDED]
                terms = np.flatnonzero(asked[i])
                exact = total[i, near] + (asked[i, terms, None] * self.full[terms[:, None], near]).sum(0)
                near, exact = near[exact >= floor[start + i]], exact[exact >= floor[start + i]]
                best = np.lexsort((self.ids[near], -exact))[:k]
                if len(best):
                    yield start + i, self.ids[near[best]], exact[best]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, floor: np.ndarray, k: int, shard_words: int) -> Iterator[pa.RecordBatch]:
    gathered: list[tuple] = []
    floor = floor.copy()  # the k-th best score of each query so far

    def answers() -> pa.RecordBatch:
        shift = np.cumsum([0, *(len(g[0]) for g in gathered)])
        shard = Shard(np.concatenate([g[0] for g in gathered]), np.concatenate([g[1] for g in gathered]),
                      np.concatenate([g[2] + s for g, s in zip(gathered, shift)]), np.concatenate([g[3] for g in gathered]), queries)
        gathered.clear()
        # so many rows hold k different documents besides the query itself, even if the most repeated ones score best
        rows = int(np.sort(np.unique(shard.ids, return_counts=True)[1])[-(k + 1):].sum())
        query, docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for i, found, score in shard.search(queries, rows, floor):
            best = np.sort(np.unique(found, return_index=True)[1])
            best = best[found[best] != queries.ids[i]][:k]
            found, score = found[best], score[best]
            if len(found) == k:
                floor[i] = max(floor[i], score[-1] - 1e-9)
            query.append(np.full(len(found), queries.ids[i]))
            docs.append(found)
            scores.append(score)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (query, docs, scores)], ["query_id", "doc_id", "score"])

    size = 0
    for batch in batches:
        for part in slices(batch):
            terms, owner, counts = _terms(part["text"])
            gathered.append((part["doc_id"].to_numpy(), terms, owner, counts))
            size += len(terms)
            if size >= shard_words:
                size = 0
                yield answers()
    if gathered and len(queries.ids):
        yield answers()


def search(docs: DataFrame, queries: DataFrame, k: int = TOP, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``k`` documents that score highest for each query by BM25, ties by smaller id.

    Terms are runs of letters and digits, with A-Z lower-cased. A term counts once in a query. A document with the id of
    the query isn't returned.

    :param docs: has ``doc_id`` and ``text``; other columns are ignored. Rows without an id are left out. Rows of equal id
        are one result, with the score of the best of them.
    :param queries: has ``query_id`` and ``text``. Queries of equal id are one; those without terms find nothing.
    :param shard_words: length of the documents that are indexed together.
    :return: ``query_id``, ``rank`` from 1 on, ``doc_id`` and ``score``.
    """
    docs = texts_of(docs).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    frequencies = docs.mapInArrow(_frequencies, "term bigint, n bigint, words bigint").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words"))
    asked = queries.select(F.col("query_id").cast("bigint").alias("query_id"), F.col("text").cast("string").alias("text")).filter(
        "query_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_query_terms, "query_id bigint, term bigint").distinct()
    frequencies = checkpointed(frequencies)
    total = frequencies.filter("term = 0").first()
    if total is None:
        return docs.sparkSession.createDataFrame([], "query_id bigint, rank int, doc_id bigint, score double")
    weight = F.log1p((total["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = checkpointed(asked.join(frequencies, "term").select("query_id", "term", weight.alias("weight")))
    parts = max(1, -(-asked.count() // QUERY_TERMS))
    # thresholds are of use once there are several shards with enough documents
    shards = max(1, min(total["words"] // shard_words, total["n"] // (10 * k)))
    steps = ceil(log(shards, GROWTH))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(GROWTH ** steps))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")

    def ranked(found: DataFrame) -> DataFrame:
        found = found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)

    every = None
    for part in range(parts):
        rows = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part).toArrow()  # about QUERY_TERMS
        terms, which, at = np.unique(rows["term"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
        ids, query = np.unique(rows["query_id"].to_numpy(), return_inverse=True)
        order = np.argsort(query, kind="stable")
        sent = docs.sparkSession.sparkContext.broadcast(Queries(
            ids, np.searchsorted(query[order], np.arange(len(ids) + 1)), at[order].astype(np.int32), terms,
            rows["weight"].to_numpy()[which], max(1.0, total["words"] / total["n"])))
        floor, found = np.zeros(len(ids)), None
        for step in range(steps + 1):
            some = docs.filter((place >= (GROWTH ** (step - 1) if step else 0)) & (place < GROWTH ** step))
            if step < steps:  # few documents of each file: gathered, so that they fill whole shards
                some = some.repartition(max(1, shards * GROWTH ** step // GROWTH ** steps))
            known = docs.sparkSession.sparkContext.broadcast(floor)
            best = some.mapInArrow(lambda it, sent=sent, known=known: _search(it, sent.value, known.value, k, shard_words),
                                   "query_id bigint, doc_id bigint, score double")
            found = best if found is None else found.union(best)
            if step < steps:
                found = checkpointed(ranked(found).drop("rank"))
                last = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).filter(
                    F.col("n") == k).toArrow()  # a row for each query that was sent
                floor = np.zeros(len(ids))
                floor[np.searchsorted(ids, last["query_id"].to_numpy())] = last["score"].to_numpy() - 1e-9
        every = found if every is None else every.union(found)
    return ranked(every).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 50, searched among all."""
    docs = corpus_table(spark, location, "documents")
    return search(docs, docs.filter("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"))
