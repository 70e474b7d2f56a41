"""Scoring documents by masked pseudo-likelihood.

Every word is hidden in turn and predicted from its neighbours on both sides; the sum of the log-probabilities scores the
document. The predictor is a small network, trained here on every word of the corpus: the vectors of the neighbours, side
by side, pass through one hidden layer, which predicts first a block of words of like frequency and then the word in it.

The network knows the most frequent words one by one. It predicts the others as one, and each of them has its share of
their occurrences in the corpus. These counts are a table that Spark joins, so that they grow with the corpus.

Training runs where the data are: each task starts from the same parameters and learns from all its documents, and the
results are averaged. A first round on some of the words gives all tasks a common start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsheet.llm.tables import corpus_table, texts_of
from repsheet.llm.words import BYTE_CODES, LOWER, slices, words
from repsheet.operators.ranges import checkpointed

BLOCK, BLOCKS = 96, 96
KNOWN = BLOCK * BLOCKS  # words that the network tells apart; also the place of all others
REACH = 3
AROUND = tuple(step for step in range(-REACH, REACH + 1) if step)
WIDTH, HIDDEN = 12, 16
WARM = 16  # the first round learns from one run of words in so many
RATE = 0.1
FEWEST, MOST = 256, 16384  # words in a training step, which grow as a task learns
ROWS = 1024  # words whose chances are worked out at once, so that these stay in the processor's cache
PIECES = 256  # in which tasks send their parameters


@dataclass
class Network:
    """``known`` has the hashes of known words in order, and ``place`` their ranks by frequency; the rest is learnt."""

    known: np.ndarray
    place: np.ndarray
    near: np.ndarray  # vector of each word as a neighbour
    mix: np.ndarray  # vectors side by side, hidden unit
    blocks: np.ndarray  # hidden unit (the last: always 1), block (the last: words that aren't known)
    inside: np.ndarray  # block, hidden unit, word in the block

    def learnt(self) -> tuple[np.ndarray, ...]:
        return self.near, self.mix, self.blocks, self.inside

    def places(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.full(len(hashes), KNOWN, np.int32)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.place[at], KNOWN).astype(np.int32)


@dataclass
class Model:
    """The network, and ``counts`` (``word``, ``n``) of the words that it doesn't know, with their number and total."""

    network: Network
    counts: DataFrame
    kinds: int
    total: int


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the text that it belongs to."""
    found = words(texts)
    return found.hashes(BYTE_CODES[LOWER]).view(np.int64), found.owner()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            word, n = np.unique(_hashed(part["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])


def untrained(docs: DataFrame) -> Model:
    """Word counts of all documents, and a network that knows frequencies only."""
    counts = checkpointed(docs.mapInArrow(_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    known, often = top["word"].to_numpy(), top["n"].to_numpy()
    others = counts
    if len(known):
        last = F.struct(F.lit(-int(often[-1])).alias("n"), F.lit(int(known[-1])).alias("word"))
        others = counts.filter(F.struct((-F.col("n")).alias("n"), F.col("word")) > last)
    kinds, total = others.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    mass = np.full(KNOWN, 1e-6)
    mass[:len(often)] = often
    mass = mass.reshape(BLOCKS, BLOCK)
    sums = np.append(mass.sum(1), total + 0.5)
    dice, order = np.random.default_rng(1), np.argsort(known)
    blocks = np.zeros((HIDDEN + 1, BLOCKS + 1), np.float32)
    blocks[-1] = np.log(sums / sums.sum())
    inside = np.zeros((BLOCKS, HIDDEN + 1, BLOCK), np.float32)
    inside[:, -1] = np.log(mass / sums[:-1, None])
    return Model(Network(known[order], order.astype(np.int32), dice.normal(0, 0.5, (KNOWN + 1, WIDTH)).astype(np.float32),
                         dice.normal(0, 0.2, (len(AROUND) * WIDTH, HIDDEN)).astype(np.float32), blocks, inside),
                 others, kinds, total)


class _Run:
    """Words ``a`` to ``b`` of a sequence, each hidden and seen through its neighbours in the same text."""

    def __init__(self, net: Network, places: np.ndarray, owner: np.ndarray, a: int, b: int):
        self.net, self.n, self.wanted = net, b - a, places[a:b]
        low, high = max(0, a - REACH), min(len(places), b + REACH)
        self.inner = slice(low - a + REACH, high - a + REACH)
        self.around = places[low:high]
        vectors, text = np.zeros((self.n + 2 * REACH, WIDTH), np.float32), np.full(self.n + 2 * REACH, -1)
        vectors[self.inner], text[self.inner] = net.near[self.around], owner[low:high]
        self.same = [(text[self.shifted(step)] == owner[a:b])[:, None] for step in AROUND]
        self.window = np.hstack([vectors[self.shifted(step)] * same for step, same in zip(AROUND, self.same)])
        self.hidden = np.ones((self.n, HIDDEN + 1), np.float32)
        np.tanh(self.window @ net.mix, out=self.hidden[:, :-1])

    def shifted(self, step: int) -> slice:
        return slice(REACH + step, REACH + step + self.n)

    def by_block(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each block of known words, and which words of the run belong to it."""
        block = self.wanted // BLOCK
        order = np.argsort(block, kind="stable")
        edges = np.searchsorted(block[order], np.arange(BLOCKS + 1))
        for k in np.flatnonzero(np.diff(edges)):
            yield int(k), order[edges[k]:edges[k + 1]]


def _odds(hidden: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is to be divided by its sum to give the chances of each outcome, and these sums."""
    out = hidden @ weights
    np.minimum(out, 80, out=out)
    np.exp(out, out=out)
    return out, out @ np.ones(out.shape[1], np.float32)


def _misses(hidden: np.ndarray, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The chance of each outcome, less 1 for the one that came."""
    out, sums = _odds(hidden, weights)
    out *= (1 / sums)[:, None]
    out[np.arange(len(wanted)), wanted] -= 1
    return out


def _hits(hidden: np.ndarray, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The chance of the outcome that came."""
    out, sums = _odds(hidden, weights)
    return out[np.arange(len(wanted)), wanted] / sums


def _descend(values: np.ndarray, seen: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
    """One step down ``slope``; ``seen`` sums squared slopes, to shorten later steps."""
    seen[rows] += slope ** 2
    values[rows] -= RATE * slope / np.sqrt(seen[rows])


def _step(run: _Run, seen: tuple[np.ndarray, ...]) -> None:
    """Learn from a run of words: one step down the gradient of their log-loss."""
    net, hidden = run.net, run.hidden
    miss = np.empty((run.n, BLOCKS + 1), np.float32)
    for a in range(0, run.n, ROWS):
        miss[a:a + ROWS] = _misses(hidden[a:a + ROWS], net.blocks, run.wanted[a:a + ROWS] // BLOCK)
    back = miss @ net.blocks[:-1].T
    _descend(net.blocks, seen[2], hidden.T @ miss)
    for k, rows in run.by_block():
        own = hidden[rows]
        miss = _misses(own, net.inside[k], run.wanted[rows] % BLOCK)
        back[rows] += miss @ net.inside[k, :-1].T
        _descend(net.inside[k], seen[3][k], own.T @ miss)
    back *= 1 - hidden[:, :-1] ** 2
    apart = back @ net.mix.T
    _descend(net.mix, seen[1], run.window.T @ back)
    slope = np.zeros((run.n + 2 * REACH, WIDTH), np.float32)
    for k, step in enumerate(AROUND):
        slope[run.shifted(step)] += apart[:, k * WIDTH:(k + 1) * WIDTH] * run.same[k]
    order = np.argsort(run.around, kind="stable")
    rows, first = np.unique(run.around[order], return_index=True)
    _descend(net.near, seen[0], np.add.reduceat(slope[run.inner][order], first), rows)


def _learn(batches: Iterator[pa.RecordBatch], start: Network, every: int) -> Iterator[pa.RecordBatch]:
    net = replace(start, near=start.near.copy(), mix=start.mix.copy(), blocks=start.blocks.copy(), inside=start.inside.copy())
    seen, learnt = tuple(np.ones_like(values) for values in net.learnt()), 0
    for batch in batches:
        for part in slices(batch):
            found = words(part["text"])
            owner, n, a = found.owner(), len(found.start), 0
            while a < n:
                b = min(n, a + min(MOST, max(FEWEST, learnt // 8)))
                low, high = max(0, a - REACH), min(n, b + REACH)
                # words between the runs are never hashed
                hashes = found.between(low, high).hashes(BYTE_CODES[LOWER]).view(np.int64)
                _step(_Run(net, net.places(hashes), owner[low:high], a - low, b - low), seen)
                learnt += b - a
                a += (b - a) * every
    if learnt:
        pieces = np.array_split(np.concatenate([values.ravel() for values in net.learnt()]), PIECES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PIECES), pa.int32()), pa.array([learnt] * PIECES, pa.int64()), pa.array([p.tobytes() for p in pieces], pa.binary())],
            ["piece", "weight", "data"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted mean of each piece, which all lie in one partition; rows are added up as they come."""
    sums, weights = {}, {}
    for batch in batches:
        for piece, weight, data in zip(*(column.to_pylist() for column in batch.columns)):
            sums[piece] = sums.get(piece, 0) + weight * np.frombuffer(data, np.float32).astype(np.float64)
            weights[piece] = weights.get(piece, 0) + weight
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([(sums[k] / weights[k]).astype(np.float32).tobytes() for k in sums], pa.binary())],
        ["piece", "data"])


def train(docs: DataFrame) -> Model:
    """Fit the model on all words of all documents of ``docs`` (column ``text``)."""
    docs = docs.select("text")
    model = untrained(docs)
    for every in (WARM, 1):
        sent = docs.sparkSession.sparkContext.broadcast(model.network)  # of fixed size
        learnt = docs.mapInArrow(lambda it: _learn(it, sent.value, every), "piece int, weight bigint, data binary")
        rows = learnt.repartition("piece").mapInArrow(_average, "piece int, data binary").collect()  # PIECES rows
        if rows:
            values, parts = np.frombuffer(b"".join(r.data for r in sorted(rows)), np.float32), []
            for old in model.network.learnt():
                parts.append(values[:old.size].reshape(old.shape))
                values = values[old.size:]
            near, mix, blocks, inside = parts
            model = replace(model, network=replace(model.network, near=near, mix=mix, blocks=blocks, inside=inside))
    return model


def log_chances(net: Network, places: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The log-probability of each word given those around it; words that aren't known count as one."""
    out = np.empty(len(places))
    for a in range(0, len(places), MOST):
        run = _Run(net, places, owner, a, min(len(places), a + MOST))
        chance = np.concatenate([_hits(run.hidden[k:k + ROWS], net.blocks, run.wanted[k:k + ROWS] // BLOCK)
                                 for k in range(0, run.n, ROWS)])
        for k, rows in run.by_block():
            chance[rows] *= _hits(run.hidden[rows], net.inside[k], run.wanted[rows] % BLOCK)
        out[a:a + run.n] = np.log(np.maximum(chance, 1e-30))
    return out


def score_documents(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """Score each text by the log-probability of its words, each given those around it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.

    :param docs: has ``doc_id`` and ``text``; other columns are ignored.
    :param model: what ``train`` returned; by default one is trained on ``docs``.
    :return: for each row of ``docs``: ``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word``, its mean. A text that
        is null or has no words has 0, 0.0 and null. Repeated rows are scored alike.
    """
    docs = texts_of(docs)
    model = model or train(docs)
    sent = docs.sparkSession.sparkContext.broadcast(model.network)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                hashes, owner = _hashed(part["text"])
                places = sent.value.places(hashes)
                sums = np.bincount(owner, log_chances(sent.value, places, owner), part.num_rows).astype(float)
                rare = np.flatnonzero(places == KNOWN)
                first = np.searchsorted(owner[rare], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + part.num_rows)), part["doc_id"], pa.array(np.bincount(owner, minlength=part.num_rows)),
                     pa.array(sums), pa.ListArray.from_arrays(pa.array(first), pa.array(hashes[rare]))],
                    ["row", "doc_id", "n_words", "known", "rare"])
                row += part.num_rows

    # stored, so that row numbers stay the same in both readings
    scored = checkpointed(docs.mapInArrow(scores, "row bigint, doc_id bigint, n_words bigint, known double, rare array<bigint>"))
    share = F.log((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(model.total + 0.5 * (model.kinds + 1)))
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left").groupBy("row").agg(
        F.sum(share).alias("others"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", (F.col("known") + F.coalesce("others", F.lit(0.0))).alias("log_likelihood")).withColumn(
        "per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """How predictable each document's words are from their neighbours, under a model of the whole corpus."""
    return score_documents(corpus_table(spark, location, "documents"))
