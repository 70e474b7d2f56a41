"""Finding documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, names (capitalised words inside a sentence) and units after a number are replaced by a
placeholder of their type, and what they said is kept beside it as the slot's value. Windows of the template are joined
by hash with those of the benchmark; where slots are dense, a window goes on until it has enough plain words to mean
something. Texts are read in three ways, each joined by itself: with names only inside sentences,
with every capitalised word as a name, so that "Ann" may also start a sentence, and as plain words, for copies in any case
and for items that are mostly numbers or names. A match counts only if the slots agree: wherever the item repeats a value, so must
the document, and where it has different ones, so must the document. "Ann has 3 pens, Bob has 3" is thus found as
"Eve has 7 pens, Tom has 7", but not as "Eve has 7 pens, Tom has 2".
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsheet.llm.tables import corpus_table, texts_of
from repsheet.llm.words import BYTE_CODES, LETTERS, LOWER, slices, spans, words

WINDOW = 8  # template words
LEAST_WORDS = 5  # of an item
SHARE = 0.8  # of an item's words that a document must hold
KEYS = 4_000_000  # windows of the benchmark up to which they are sent to all tasks, as 8 bytes each
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hours minutes seconds days weeks months years "
         "percent usd eur dollars euros cents meters metres miles inches feet grams pounds liters litres").split()
INSIDE, ANYWHERE, PLAIN = range(3)  # where names are slots; PLAIN: no slots at all
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def _hashes(texts: list[str]) -> np.ndarray:
    return words(pa.array(texts, pa.string()), LETTERS).hashes(BYTE_CODES[LOWER])


_UNITS = np.sort(_hashes(UNITS))


def template(texts: pa.Array, way: int = INSIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the template words, the hashed value of each slot (0 for a plain word), and the text of each."""
    found = words(texts, LETTERS)
    if not len(found.start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    plain, owner = found.hashes(BYTE_CODES[LOWER]), found.owner()
    if way == PLAIN:
        return plain, np.zeros(len(plain), np.int64), owner
    first, before = found.data[found.start], found.data[np.maximum(found.start - 1, 0)]
    follows = np.append(False, owner[1:] == owner[:-1])
    gap = found.start - np.append(0, found.end[:-1])
    number = (first >= 48) & (first <= 57)
    name = (first >= 65) & (first <= 90) & ((way == ANYWHERE) | (follows & (gap == 1) & (before == 32)))
    unit = follows & np.append(False, number[:-1]) & np.isin(plain, _UNITS)
    kind = np.select([unit, number, name], [UNIT, NUMBER, NAME], np.uint64(0))
    # "3.14", "1,000" and "Ada Lovelace" fill one slot
    same = follows & (gap == 1) & np.append(False, kind[1:] == kind[:-1])
    joined = same & (((kind == NUMBER) & ((before == 46) | (before == 44))) | (kind == NAME))
    at = np.flatnonzero(~joined)
    value = np.add.reduceat(plain * np.where(joined, np.uint64(31), np.uint64(1)), at)
    slot = kind[at] != 0
    return np.where(slot, kind[at], plain[at]), np.where(slot, value.view(np.int64) | 1, 0), owner[at]


def _spans(plain: np.ndarray, owner: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the windows: ``window`` words from each on, and further until half as many are plain."""
    first, at = np.append(0, np.cumsum(counts)), np.arange(len(plain))
    seen = np.append(0, np.cumsum(plain))
    end = np.maximum(at + window, np.searchsorted(seen, seen[:-1] + window // 2))
    whole = end <= first[owner + 1]
    return at[whole], end[whole]


def _windows(batches: Iterator[pa.RecordBatch], window: int, name: str, keys: np.ndarray | None = None,
             short: tuple[int, ...] | None = None) -> Iterator[pa.RecordBatch]:
    """Windows of template words, with the values of their slots.

    Items that are shorter than a window have one, all of it. ``short`` are the lengths of such items, at which documents
    have windows, too. ``keys``: the hashes that are wanted, sorted, or None for all.
    """
    for batch in batches:
        for part, way in product(slices(batch), (INSIDE, ANYWHERE, PLAIN)):
            hashes, values, owner = template(part["text"], way)
            if not len(hashes):
                continue
            counts = np.bincount(owner, minlength=part.num_rows)
            first = np.append(0, np.cumsum(counts))
            at, end = _spans(values == 0, owner, counts, window)
            if short is None:
                few = np.flatnonzero((counts >= LEAST_WORDS) & (counts < window))
                more, ends = [first[few]], [first[few + 1]]
            else:
                more = [np.flatnonzero(np.arange(len(owner)) + size <= first[owner + 1]) for size in short]
                ends = [start + size for start, size in zip(more, short)]
            at, end = np.concatenate([at, *more]), np.concatenate([end, *ends])
            key = spans(hashes, at, end) ^ np.uint64(way)
            if keys is not None:
                place = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                wanted = keys[place] == key if len(keys) else np.zeros(len(key), bool)
                at, end, key = at[wanted], end[wanted], key[wanted]
            size = end - at
            upto = np.cumsum(size)
            inside = values[np.arange(upto[-1] if len(upto) else 0) + np.repeat(at - upto + size, size)]
            ends = np.append(0, np.cumsum(inside != 0))[np.append(0, upto)]
            good = 2 * np.diff(ends) <= np.maximum(size, window)
            good |= size > window  # these have enough plain words by their making
            slots = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(inside[inside != 0]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), part[name].take(pa.array(owner[at])), pa.array((at - first[owner[at]]).astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(np.full(len(at), way, np.int32)), pa.array(counts[owner[at]].astype(np.int32)), slots],
                ["key", name, "at", "size", "way", "length", "slots"]).filter(pa.array(good))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """Find documents that hold a benchmark item, word for word or with other values in its slots.

    Case and punctuation are ignored.

    :param docs: has ``doc_id`` and ``text``; other columns are ignored.
    :param benchmark: has ``item_id`` and ``text``.
    :param share: how much of an item must be found, with slots that agree.
    :return: for each document and item found: ``doc_id``, ``item_id``, ``share`` of the item's words, and ``changed``,
        whether slots have other values. Rows of equal id count as one document or item. Rows without an id or text
        are never found, nor are items of fewer than ``LEAST_WORDS`` words, which say too little (see ``too_short``). Items
        with fewer than ``window / 2`` words that are no slots are found only word for word.
    """
    kinds = "key bigint, {} bigint, at int, size int, way int, length int, slots array<bigint>"
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).filter(
        "item_id IS NOT NULL").mapInArrow(lambda it: _windows(it, window, "item_id"), kinds.format("item_id"))
    short = tuple(r["size"] for r in items.filter(F.col("size") < window).select("size").distinct().collect())
    few = items.select("key").distinct().limit(KEYS + 1).toArrow()["key"].to_numpy()
    # the hashes only spare windows that match nothing the way to the join; a larger benchmark is joined without them
    keys = docs.sparkSession.sparkContext.broadcast(np.sort(few.view(np.uint64)) if len(few) <= KEYS else None)
    found = texts_of(docs).filter("doc_id IS NOT NULL").mapInArrow(
        lambda it: _windows(it, window, "doc_id", keys.value, short), kinds.format("doc_id"))
    both = found.withColumnsRenamed({"at": "there", "slots": "said", "length": "_length"}).join(items, ["key", "size", "way"])
    # words found at one distance belong to one copy of the item; its slots must agree as a whole
    copies = both.withColumn("shift", F.col("there") - F.col("at")).groupBy("doc_id", "item_id", "way", "shift").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1)))).alias("words"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "said")))).alias("pairs"), F.max("length").alias("length"))
    distinct = lambda name: F.size(F.array_distinct(F.col("pairs")[name]))
    agree = (distinct("slots") == F.size("pairs")) & (distinct("said") == F.size("pairs"))
    changed = F.exists("pairs", lambda pair: pair["slots"] != pair["said"])
    held = copies.filter(agree).groupBy("doc_id", "item_id", "way").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("words")))) / F.max("length")).alias("share"), F.max(changed).alias("changed"))
    return held.filter(F.col("share") >= share).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("changed").alias("changed"))


def too_short(benchmark: DataFrame) -> DataFrame:
    """Items that can't be looked for, as many texts hold so few words by chance."""
    size = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
    return benchmark.filter(size < LEAST_WORDS)


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return find_leaks(corpus_table(spark, location, "documents"), corpus_table(spark, location, "benchmark"))
