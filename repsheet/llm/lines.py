"""Removing lines that a document shares with an earlier one, by aligning the two.

Lines are rarely shared by chance, so documents that overlap are found through the hashes of their lines: each line that
also stands in an earlier document names the first of these as a partner to align with. The rarer the line, the fewer
documents it pairs; but even a line found in a third of all documents gives each of them one partner, never all others.
The lines of a copied block may first stand in different documents, none of which holds the block. So the shortest runs of
lines that have enough words to be deleted name partners too; each line of such a block is in one of its runs.

Two documents are aligned by a patience diff: lines that occur once in both are matched, the longest increasing run of
matches is kept, each match grows over equal lines before and after it, and the gaps between matches are aligned in the
same way. The blocks that align are deleted from the later document, if they have enough words to be more than a stock
phrase.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repsheet.llm.tables import corpus_table, texts_of, with_marks
from repsheet.llm.words import slices, spans, words
from repsheet.operators.ranges import checkpointed

LEAST_WORDS = 10  # of an aligned block
GAPS = 30  # gaps within gaps that are looked into, so that work stays in proportion to length

_LINE = np.ones(256, np.uint8)
_LINE[10] = 0


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and the number of words of each line that isn't empty, and its number in the text."""
    for batch in batches:
        for part in slices(batch):
            found, own = words(part["text"], _LINE), words(part["text"])
            first = pa.array(found.first.astype(np.int32))
            breaks = np.append(0, np.cumsum(found.data == 10))
            number = breaks[found.start] - np.repeat(breaks[found.offsets[:-1]], found.counts())
            sizes = np.searchsorted(own.start, found.end) - np.searchsorted(own.start, found.start)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["version"], pa.ListArray.from_arrays(first, pa.array(found.hashes().view(np.int64))),
                 pa.ListArray.from_arrays(first, pa.array(number.astype(np.int32))),
                 pa.ListArray.from_arrays(first, pa.array(sizes.astype(np.int32)))],
                ["doc_id", "version", "lines", "numbers", "sizes"])


def _keys(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The hash of each line, and of the shortest runs of lines with ``least`` words that start or end at each."""
    for batch in batches:
        lines = batch["lines"].flatten().to_numpy().view(np.uint64)
        counts = batch["lines"].value_lengths().to_numpy()
        owner, last = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts)
        total, at = np.append(0, np.cumsum(batch["sizes"].flatten().to_numpy(), dtype=np.int64)), np.arange(len(lines))
        end = np.searchsorted(total, total[:-1] + max(1, least))
        start = np.searchsorted(total, total[1:] - max(1, least), "right") - 1
        ahead, back = (end <= last[owner]) & (end > at + 1), (start >= (last - counts)[owner]) & (start < at)
        runs = np.unique(np.stack([np.append(at[ahead], start[back]), np.append(end[ahead], at[back] + 1)]), axis=1)
        own = pa.array(np.append(owner, owner[runs[0]]))
        keys = np.append(lines, spans(lines, runs[0], runs[1]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(own), batch["version"].take(own), pa.array(keys.view(np.int64))],
                                         ["doc_id", "version", "line"])


def _anchors(early: list, late: list) -> list[tuple[int, int]]:
    """Places of lines that occur once in both, the longest run that rises in both."""
    once_early, once_late = Counter(early), Counter(late)
    place = {line: i for i, line in enumerate(early) if once_early[line] == 1}
    matches = [(place[line], j) for j, line in enumerate(late) if once_late[line] == 1 and line in place]
    # piles as in the card game
    tops, ends, back = [], [], []
    for k, (i, _) in enumerate(matches):
        pile = bisect_left(tops, i)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [i], [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(matches[k])
        k = back[k]
    return run[::-1]


def _in_turn(early: list, late: list) -> list[tuple[int, int]]:
    """Match each line with its next place in ``early``; for lines that all occur several times."""
    places = defaultdict(list)
    for i, line in enumerate(early):
        places[line].append(i)
    pairs, low = [], 0
    for j, line in enumerate(late):
        at = bisect_left(places[line], low) if line in places else 0
        if line in places and at < len(places[line]):
            low = places[line][at] + 1
            pairs.append((low - 1, j))
    return pairs


def align(early: list, late: list) -> list[tuple[int, int]]:
    """Blocks ``(start, end)`` of ``late`` that align with ``early``, in order."""
    pairs, gaps = [], [(0, len(early), 0, len(late), 0)]
    while gaps:
        a, b, c, d, depth = gaps.pop()
        while a < b and c < d and early[a] == late[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and early[b - 1] == late[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        run = _anchors(early[a:b], late[c:d]) if depth < GAPS else []
        # lines that repeat in the documents may be the only ones of their kind between two matches
        found = [(a + i, c + j) for i, j in run or _in_turn(early[a:b], late[c:d])]
        pairs += found
        if run:
            edges = [(a - 1, c - 1), *found, (b, d)]
            gaps += [(i + 1, k, j + 1, l, depth + 1) for (i, j), (k, l) in zip(edges, edges[1:])]
    pairs.sort()
    blocks: list[tuple[int, int]] = []
    for n, (i, j) in enumerate(pairs):
        if n and pairs[n - 1] == (i - 1, j - 1):
            blocks[-1] = (blocks[-1][0], j + 1)
        else:
            blocks.append((j, j + 1))
    return blocks


def _aligned(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, versions, gone = [], [], []
        for row in batch.to_pylist():
            lines = [number for a, b in align(row["early"], row["lines"]) if sum(row["sizes"][a:b]) >= least
                     for number in row["numbers"][a:b]]
            if lines:
                docs.append(row["doc_id"])
                versions.append(row["version"])
                gone.append(lines)
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(versions, pa.int64()),
                                          pa.array(gone, pa.list_(pa.int32()))], ["doc_id", "version", "gone"])


def find_shared_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The lines to delete: ``doc_id``, ``version`` (``xxhash64`` of the text) and ``gone``, their numbers from 0 on."""
    known = texts_of(docs).withColumn("version", F.xxhash64("text")).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    hashed = checkpointed(known.mapInArrow(
        _line_hashes, "doc_id bigint, version bigint, lines array<bigint>, numbers array<int>, sizes array<int>").distinct())
    held = hashed.select("doc_id", "version", "lines", "sizes").mapInArrow(
        lambda it: _keys(it, least_words), "doc_id bigint, version bigint, line bigint")
    first = held.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    partners = held.join(first, "line").filter("first < doc_id").select("doc_id", "version", "first").distinct()
    early = hashed.select(F.col("doc_id").alias("first"), F.col("lines").alias("early"))
    gone = partners.join(early, "first").join(hashed, ["doc_id", "version"]).select(
        "doc_id", "version", "early", "lines", "numbers", "sizes").mapInArrow(
        lambda it: _aligned(it, least_words), "doc_id bigint, version bigint, gone array<int>")
    return gone.groupBy("doc_id", "version").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))


def without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose numbers are in ``gone``; a null ``gone`` deletes nothing."""
    kept = F.filter(F.split(text, "\n", -1), lambda line, at: ~F.array_contains(gone, at))
    return F.when(gone.isNull(), text).otherwise(F.array_join(kept, "\n"))


def remove_shared_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Delete from each document the blocks of lines that align with a document of smaller id.

    Lines end at a line feed and are compared as they are. Documents are aligned on the input, not on what is left.

    :param docs: has ``doc_id`` and ``text``; other columns are ignored.
    :param least_words: aligned blocks with fewer words stay.
    :return: for each row of ``docs``: ``doc_id``, ``n_lines``, ``n_removed`` and ``text``, the lines left. A null text
        has no lines and stays null. A row without an id is kept whole and removes nothing. Rows of equal id don't
        remove each other's lines.
    """
    marked = with_marks(texts_of(docs), find_shared_lines(docs, least_words))
    text, gone = F.col("row.text"), F.col("gone")
    breaks = F.length(text) - F.length(F.translate(text, "\n", ""))
    return marked.select("row.doc_id", F.coalesce(breaks + 1, F.lit(0)).cast("bigint").alias("n_lines"),
                         F.coalesce(F.array_size(gone), F.lit(0)).cast("bigint").alias("n_removed"), without_lines(text, gone).alias("text"))


def shared_lines(spark: SparkSession, location: str) -> DataFrame:
    """All documents without the lines that they share with an earlier one."""
    return remove_shared_lines(corpus_table(spark, location, "documents"))
