"""Group the spelling variants of a corpus: words that are one letter apart, led by their most frequent form.

A word that is one insertion, deletion or replacement away from another shares one of its halves exactly. The words are
therefore searched twice: from the front, matching the first half exactly and allowing one error in the rest, and from
the back. Both searches use an FM-index over the words, each between delimiters, in which the words that continue what
has been read so far are a range of suffix ranks.

Words are dealt into blocks of consecutive words, as each half names a range of the order, and every block has its own
index. A word is looked up only in the blocks that its half reaches into. Where many words share a half, they fill
several blocks, and their look-ups are dealt to several tasks per block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repsheet.llm.tables import texts_of
from repsheet.operators.ranges import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7  # code points of the shortest word that is looked at
RARELY = 2  # occurrences from which on a string of letters counts as a word
LEADS = 10  # times that a form is more frequent than its variant

WORDS_PER_BLOCK = 100_000
QUERIES_PER_STEP = 20_000
HELD = 500_000  # words counted in a task before they are handed on
PIECE = 1 << 20  # code points of a text that are read at a time

_RUN = re.compile(f"[{LETTERS}]+")
_GAP = re.compile(f"[^{LETTERS}]")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        long = [(word, n) for word, n in counts.items() if len(word) >= SHORTEST]
        counts.clear()
        return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in long], pa.string()),
                                           "n": pa.array([n for _, n in long], pa.int64())})

    for batch in batches:
        for value in batch.column("text"):
            # bytes have no capitals but A-Z
            text = (value.as_py() or "").encode().lower().decode()
            at = 0
            while at < len(text):
                gap = _GAP.search(text, at + PIECE)
                end = gap.start() if gap else len(text)
                counts.update(_RUN.findall(text, at, end))
                at = end
            if len(counts) > HELD:
                yield counted()
    yield counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences, of the words in ``text``: runs of Latin letters, with A-Z in lower case.

    Words shorter than ``SHORTEST`` or with fewer than ``RARELY`` occurrences are left out. A null text has no words.
    """
    return texts_of(docs).select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= RARELY)


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


class WordIndex:
    """An FM-index over distinct words that reads them letter by letter from their start.

    The indexed text holds the words backwards, each after a delimiter, so that the usual step of the index, which puts a
    letter before what has been matched, goes one letter on in the word.
    """

    def __init__(self, words: list[str]) -> None:
        codes = _codes([word[::-1] + "\0" for word in words])
        self.letters, text = np.unique(codes, return_inverse=True)
        self.text, self.size = text, len(text)
        ends = np.flatnonzero(text == 0)
        self.starts = np.append(0, ends[:-1] + 1)
        self.count = len(words)

        # suffix ranks by doubling; each delimiter has a rank of its own, so no suffix is compared beyond its word
        rank = text + self.count
        rank[ends] = np.arange(self.count)
        width = 1
        while rank.max() + 1 < self.size or width == 1:
            after = np.zeros(self.size, np.int64)
            after[:-width] = rank[width:] + 1
            rank = np.unique(rank * (self.size + self.count + 2) + after, return_inverse=True)[1]
            width *= 2
        suffixes = np.argsort(rank)
        self.before = text[suffixes - 1]
        order = np.argsort(self.before, kind="stable")
        self._steps = self.before[order] * self.size + order
        # the word that ends where a delimiter precedes the suffix
        self._whole = np.searchsorted(self.starts, suffixes[order[:self.count]])

    def encode(self, words: list[str]) -> np.ndarray:
        """Letters of equally long words as numbers of this index, one row a word; unknown letters match nothing."""
        codes = _codes(words).reshape(len(words), -1)
        found = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[found] == codes, found, len(self.letters))

    def step(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank ranges after one more letter."""
        return np.searchsorted(self._steps, letter * self.size + low), np.searchsorted(self._steps, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """All ways to go on from each range: its number, the letter, and the range after it."""
        width = high - low
        narrow = np.flatnonzero(width < len(self.letters))
        # few words: see which letters they have ...
        owner = np.repeat(narrow, width[narrow])
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow]) + low[owner]
        seen = np.unique(owner * len(self.letters) + self.before[rows])
        # ... many words: try every letter
        wide = np.flatnonzero(width >= len(self.letters))
        every = (wide[:, None] * len(self.letters) + np.arange(len(self.letters))).ravel()
        owner, letter = np.divmod(np.concatenate([seen, every]), len(self.letters))
        to_low, to_high = self.step(letter, low[owner], high[owner])
        good = (letter > 0) & (to_high > to_low)
        return owner[good], letter[good], to_low[good], to_high[good]

    def near(self, queries: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word that differ by one letter, after ``exact`` letters in common; each pair once."""
        length = queries.shape[1]
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.count)
        for j in range(exact):
            low, high = self.step(queries[:, j], low, high)
        right = np.flatnonzero(high > low)
        low, high = low[right], high[right]
        none = np.zeros(0, np.int64)
        wrong = none, none, none  # query and range of what has been read with an error
        for j in range(exact, length):
            own = queries[right, j]
            owner, letter, to_low, to_high = self.branches(low, high)
            other = letter != own[owner]
            # another letter stands for this one or, where the word is longer, before it
            changed = right[owner[other]], to_low[other], to_high[other]
            query, a, b = (np.concatenate(pair) for pair in zip(wrong, changed))
            a, b = self.step(queries[query, j], a, b)
            # the word lacks this letter; of equal letters in a row, the last one
            lacks = own != queries[right, j + 1] if j + 1 < length else np.ones(len(right), bool)
            lacking = right[lacks], low[lacks], high[lacks]
            wrong = tuple(np.concatenate(parts) for parts in zip((query[b > a], a[b > a], b[b > a]), changed, lacking))
            right, low, high = right[owner[~other]], to_low[~other], to_high[~other]
        owner, _, to_low, to_high = self.branches(low, high)
        query, low, high = (np.concatenate(pair) for pair in zip(wrong, (right[owner], to_low, to_high)))
        low, high = self.step(0, low, high)
        return query[high > low], self._whole[low[high > low]]


def _nearest(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """For each query, how many words of a block are near it, and the most frequent of them."""
    found = []
    if len(index) and len(queries):
        backward = bool(index["backward"].iloc[0])
        keys, n = index["key"].tolist(), index["n"].to_numpy()
        words = np.array([key[::-1] for key in keys] if backward else keys, object)
        place = np.empty(len(words), np.int64)
        place[np.argsort(words)] = np.arange(len(words))
        tree = WordIndex(keys)
        for length, same in queries.groupby(queries["key"].str.len())["key"]:
            first = length // 2
            for at in range(0, len(same), QUERIES_PER_STEP):
                part = same.iloc[at:at + QUERIES_PER_STEP].tolist()
                codes = tree.encode(part)
                query, word = tree.near(codes, length - first if backward else first)
                if backward:  # words that also share the first half are found from the front
                    halves = tree.text[tree.starts[word][:, None] + np.arange(first)]
                    new = (halves != codes[query][:, ::-1][:, :first]).any(axis=1)
                    query, word = query[new], word[new]
                best = np.lexsort((place[word], -n[word], query))
                query, first_of, near = np.unique(query[best], return_index=True, return_counts=True)
                word = word[best][first_of]
                found.append(pd.DataFrame({"word": [part[q][::-1] if backward else part[q] for q in query], "near": near,
                                           "form": words[word], "form_n": n[word]}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "near": [], "form": [], "form_n": []})


def near_words(words: DataFrame, block_size: int = WORDS_PER_BLOCK) -> DataFrame:
    """For each of the distinct words (``word``, ``n``) with near ones: how many, and the most frequent as ``best``.

    ``best`` is a struct of the negative count and the word, so that the smallest one leads. A word may have several rows,
    whose ``near`` add up.
    """
    size = words.count()
    both = words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"), "word", "n").select(
        "backward", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")).alias("key"), "n")
    index = checkpointed(both.repartitionByRange(-(-2 * size // block_size) or 1, "backward", "key").withColumn(
        "block", F.struct(F.spark_partition_id().alias("id"), "backward")))
    # one row for each block_size words
    edges = index.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy(
        "block.backward", "low").collect()
    sides = {side: [e for e in edges if e.block.backward == side] for side in (False, True)}

    def reached(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The blocks of all words that share the half of each word that is matched exactly."""
        lows = {side: np.array([e.low for e in found], object) for side, found in sides.items()}
        highs = {side: np.array([e.high for e in found], object) for side, found in sides.items()}
        for batch in batches:
            for side, rows in batch.groupby("backward"):
                half = [key[:(len(key) + 1) // 2 if side else len(key) // 2] for key in rows["key"]]
                first = np.searchsorted(highs[side], np.array(half, object))
                end = np.searchsorted(lows[side], np.array([h + "\U0010FFFF" for h in half], object))
                owner = np.repeat(np.arange(len(rows)), end - first)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(end - first) - (end - first), end - first)
                yield pd.DataFrame({"key": rows["key"].to_numpy()[owner], "backward": side,
                                    "id": [sides[side][k].block.id for k in first[owner] + nth]})

    visits = checkpointed(index.select("backward", "key").mapInPandas(reached, "key string, backward boolean, id int"))
    visits = visits.select(F.struct("id", "backward").alias("block"), "key")
    # one row for each block again
    tasks = F.broadcast(visits.groupBy("block").agg(F.ceil(F.count("*") / block_size).cast("int").alias("tasks")))
    visits = visits.join(tasks, "block").withColumn("task", F.pmod(F.xxhash64("key"), "tasks").cast("int")).drop("tasks")
    index = index.join(tasks, "block").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    return index.groupBy("block", "task").cogroup(visits.groupBy("block", "task")).applyInPandas(
        lambda words, queries: _nearest(words, queries), "word string, near long, form string, form_n long").select(
            "word", "near", F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that forms lead to.

    A form is ``LEADS`` times as frequent as its variant, so that chains are short and end. Each pass doubles their reach.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 0
    roots, reach = forms.select("word", F.col("form").alias("root")), 1
    while RARELY * LEADS ** (reach + 1) <= most:
        roots = checkpointed(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reach *= 2
    return roots


def spelling_variants(docs: DataFrame, block_size: int = WORDS_PER_BLOCK) -> DataFrame:
    """Lead each word of ``docs`` (column ``text``) to the form that it is most likely a variant of.

    Two words are near if they differ by one inserted, deleted or replaced letter. The form of a word is its most frequent
    near word, the first in code-point order if several are, provided it is ``LEADS`` times as frequent; else null.

    Returns ``word``, ``form``, ``root`` (where forms lead in the end; the word itself without a form), ``n``, ``n_near``
    and ``form_n``. Null and empty texts have no words, repeated documents count each time, and no documents give no rows.
    """
    words = checkpointed(word_counts(docs))
    none = F.lit(None).cast("struct<n: long, word: string>")
    near = near_words(words, block_size).withColumn("n", F.lit(None).cast("long"))
    best = F.min("best")
    leads = -best["n"] >= LEADS * F.max("n")
    found = checkpointed(near.unionByName(words.select("word", "n", F.lit(0).cast("long").alias("near"), none.alias("best"))).groupBy(
        "word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.when(leads, best["word"]).alias("form"),
                    F.when(leads, -best["n"]).alias("form_n")))
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
