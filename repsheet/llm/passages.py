"""Removing passages that repeat an earlier document, word for word.

Every document is cut into fixed, non-overlapping blocks of ``block`` words, which form the index. The blocks of later
documents that start at any word (rolling windows) probe it. A passage of ``window`` words holds several consecutive
index blocks; the one with the smallest hash stands for them on both sides, so only one block in five is indexed or
probed and none of the passages is missed.

A hit says where a repeat may lie, in the later and in the earlier document. The hit is then extended: all windows of
``window`` words around it are hashed and compared, and neighbouring windows that have an earlier holder join into
maximal exact repeats. No pair of documents is ever formed: each block and each window only asks for the smallest
document that has it, so a passage found in a third of all documents costs one row for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repsheet.llm.tables import corpus_table, texts_of
from repsheet.llm.words import mix, rolling, slices, words

WINDOW = 50
BLOCK = 5
SETTLED = 1 << 62


def _anchors(hashes: np.ndarray, owner: np.ndarray, counts: np.ndarray, window: int, block: int) -> tuple:
    """Hash of the block at each word, and where blocks stand for a passage: the smallest of a run of blocks."""
    run = (window - block + 1) // block
    at = rolling(hashes, block)
    n = len(hashes) - run * block + 1
    chosen = np.zeros(len(at), bool)
    if n > 0:
        least = at[:n].copy()
        for i in range(1, run):
            np.minimum(least, at[i * block:i * block + n], out=least)
        whole = (owner[:n] == owner[run * block - 1:]) & (counts[owner[:n]] >= window)
        for i in range(run):
            chosen[i * block:i * block + n] |= whole & (at[i * block:i * block + n] == least)
    return at, chosen


def _probes(batches: Iterator[pa.RecordBatch], window: int, block: int) -> Iterator[pa.RecordBatch]:
    """The chosen blocks with their places; one of those with equal words ``leads`` in each document."""
    for batch in batches:
        for part in slices(batch):
            found = words(part["text"])
            owner = found.owner()
            at, chosen = _anchors(found.hashes(), owner, found.counts(), window, block)
            chosen = np.flatnonzero(chosen)
            of, key = owner[chosen], at[chosen]
            order = np.lexsort((key, of))
            leads = np.ones(len(order), bool)
            leads[order[1:]] = (key[order[1:]] != key[order[:-1]]) | (of[order[1:]] != of[order[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), part["doc_id"].take(pa.array(of)),
                 pa.array((chosen - found.first[of]).astype(np.int32)), pa.array(leads)], ["key", "doc_id", "at", "leads"])


def _index(batches: Iterator[pa.RecordBatch], window: int, block: int) -> Iterator[pa.RecordBatch]:
    """The chosen blocks at multiples of ``block``: for each document and block, all places."""
    for batch in _probes(batches, window, block):
        batch = batch.filter(pa.array(batch["at"].to_numpy() % block == 0))
        key, doc, at = (batch[c].to_numpy() for c in ("key", "doc_id", "at"))
        order = np.lexsort((at, key, doc))
        key, doc, at = key[order], doc[order], at[order]
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))) if len(key) else order
        places = pa.ListArray.from_arrays(pa.array(np.append(new, len(key)).astype(np.int32)), pa.array(at))
        yield pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(doc[new]), places], ["key", "doc_id", "places"])


def _around(batches: Iterator[pa.RecordBatch], window: int, block: int) -> Iterator[pa.RecordBatch]:
    """All windows that hold a hit.

    ``place`` has the start of the window in its low half and the document's version in the other; it is negative if an
    earlier document of the same batch has the window.
    """
    for batch in batches:
        for part in slices(batch):
            found = words(part["text"])
            hashes = rolling(found.hashes(), window)
            if not len(hashes):
                continue
            hits = part["hits"].combine_chunks() if isinstance(part["hits"], pa.ChunkedArray) else part["hits"]
            of = np.repeat(np.arange(part.num_rows), hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            places = hits.flatten().to_numpy(zero_copy_only=False) + found.first[of]
            low = np.maximum(places + block - window, found.first[of])
            high = np.minimum(places, found.first[of + 1] - window)
            fits = low <= high
            change = np.zeros(len(found.start) + 1, np.int64)
            np.add.at(change, low[fits], 1)
            np.add.at(change, high[fits] + 1, -1)
            start = np.flatnonzero(np.cumsum(change)[:len(hashes)])
            of = found.owner()[start]
            key, doc = hashes[start], part["doc_id"].to_numpy()[of]
            order = np.lexsort((doc, key))
            new = np.append(True, key[order][1:] != key[order][:-1]) if len(order) else order.astype(bool)
            least = np.empty_like(doc)
            least[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else doc
            # a window known to have an earlier holder needs no comparison: its key is made its own
            settled = least < doc
            key = np.where(settled, mix(key + start.astype(np.uint64) + mix(doc.astype(np.uint64))), key)
            place = (part["version"].to_numpy()[of].astype(np.int64) << 32) + start - found.first[of]
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc), pa.array(np.where(settled, place - SETTLED, place))],
                                             ["key", "doc_id", "place"])


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            total, removed, texts = [], [], []
            for text, version, starts in zip(part["text"], part["version"].to_pylist(), part["starts"]):
                own = (text.as_py() or "").encode().split()
                total.append(len(own))
                if starts.is_valid:
                    change = np.zeros(len(own) + 1, np.int32)
                    first = starts.values.to_numpy(zero_copy_only=False)
                    first = np.where(first < 0, first + SETTLED, first)
                    first = first[first >> 32 == version] & 0xFFFFFFFF
                    np.add.at(change, first, 1)
                    np.add.at(change, first + window, -1)
                    own = list(compress(own, (np.cumsum(change[:-1]) == 0).tolist()))
                removed.append(total[-1] - len(own))
                texts.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Remove each word that lies in ``window`` consecutive words which also start in a document of smaller id.

    Words are runs of anything but ASCII white space, compared as they are. Windows are judged on the input, not on
    what is left after removal.

    :param docs: has ``doc_id`` and ``text``; other columns are ignored.
    :param block: length of the index blocks, at most half of ``window``; changes the speed, not the result.
    :return: one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left,
        joined by one space. A null text has no words. A row without an id is kept whole and removes nothing from
        others. Rows of equal id don't remove each other's words; if their texts are equal, so are their results.
    """
    if not 0 < 2 * block <= window + 1:
        raise ValueError("block must be positive and at most half of window")
    docs = texts_of(docs).withColumn("version", F.abs(F.hash("text") % (1 << 29)))
    known = docs.filter("doc_id IS NOT NULL")
    probes = known.mapInArrow(lambda it: _probes(it, window, block), "key bigint, doc_id bigint, at int, leads boolean")
    index = known.mapInArrow(lambda it: _index(it, window, block), "key bigint, doc_id bigint, places array<int>")
    first = index.groupBy("key").agg(F.min(F.struct("doc_id", "places")).alias("first"))
    # a document asks for the places in the first holder once for each different block, however often it repeats the block
    asked = F.when(F.col("leads"), F.col("first.places")).otherwise(F.array().cast("array<int>"))
    places = probes.join(first, "key").filter(F.col("doc_id") > F.col("first.doc_id")).select(F.explode(F.concat(
        F.array(F.struct("doc_id", "at")),
        F.transform(asked, lambda at: F.struct(F.col("first.doc_id").alias("doc_id"), at.alias("at"))))).alias("hit"))
    hits = places.groupBy(F.col("hit.doc_id").alias("doc_id")).agg(F.collect_set("hit.at").alias("hits"))
    around = known.join(hits, "doc_id").mapInArrow(
        lambda it: _around(it, window, block), "key bigint, doc_id bigint, place bigint")
    repeats = around.withColumn("least", F.min("doc_id").over(Window.partitionBy("key"))).filter("least < doc_id OR place < 0")
    # rows of one id are told apart by their texts
    starts = repeats.groupBy("doc_id").agg(F.collect_list("place").alias("starts"))
    unnamed = docs.filter("doc_id IS NULL").withColumn("starts", F.lit(None).cast("array<bigint>"))
    # the rows are put together only here, so that both joins above read one exchange of the texts
    named, unnamed = (rows.mapInArrow(lambda it: _without(it, window), "doc_id bigint, n_words bigint, n_removed bigint, text string")
                      for rows in (known.join(starts, "doc_id", "left"), unnamed))
    return named.union(unnamed)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """For each document, how many words repeat an earlier one in passages of 50 words, and a digest of the rest."""
    kept = remove_repeated_passages(corpus_table(spark, location, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
