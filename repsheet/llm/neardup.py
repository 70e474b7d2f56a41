"""Near-duplicate documents: MinHash banding, sequential Bayesian pruning, exact verification.

1. Each document's set of word shingles gets a signature of 512 minimum hashes. Documents of equal sets are one class
   from here on, so copies are never compared.
2. Part of the signature is cut into bands. Documents that agree in a whole band share a bucket.
3. In each bucket, one central document stands for all: the one with the largest buckets overall. Every document is
   verified against the centre it meets most often. This joins large groups with one comparison for each document.
4. Only buckets that still hold several components are compared further: signatures are read in batches, and a pair is
   dropped as soon as the posterior probability that it reaches the threshold falls below ``miss``. Pairs of one
   component need no comparison. Large buckets are cut into blocks, and blocks are compared two at a time.
5. Survivors are verified on their full shingle sets. At first each document names only the one it is most like, which
   joins most components with few pairs. Buckets that are still mixed are then compared in full where they lie, which
   returns only the links that join components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsheet.llm.tables import corpus_table, texts_of
from repsheet.llm.words import LOWER, Words, BYTE_CODES, mix, rolling, slices, words
from repsheet.operators.groups import components
from repsheet.operators.ranges import checkpointed

SHINGLE = 5
PERCENT = 85
HASHES = 512
ROWS = 6  # hashes of a band
UNMET = 1 / 80_000  # odds at which a pair at the threshold shares no band
BATCH = 64
MISS = 1e-4
BROADCAST = 2_000_000  # ids that each task may hold; above it they are joined by shuffle
PASSES = 2  # in which each document names one other
BLOCK = 512  # documents of a bucket that are compared together

_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(20)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(found: Words, length: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles; of all its words if it has fewer than ``length``."""
    hashes = found.hashes(BYTE_CODES[LOWER])
    runs = rolling(hashes, length)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        out.append(np.unique(runs[a:b - length + 1] if b - a >= length else rolling(hashes[a:b], max(1, b - a))))
    return out


def bands_for(percent: int) -> int:
    """Bands that a pair of ``percent`` % similarity needs to share one, but for odds of ``UNMET``; as many as there are hashes for."""
    alike = (max(1, percent) / 100) ** ROWS
    return 1 if alike >= 1 else min(HASHES // ROWS, ceil(log(UNMET) / log(1 - alike)))


def _signatures(batches: Iterator[pa.RecordBatch], length: int, bands_each: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(words(part["text"]), length)
            sizes = np.array([len(x) for x in sets], np.int64)
            some = np.flatnonzero(sizes)
            bands = pa.nulls(part.num_rows, pa.list_(pa.int64()))
            signs = pa.nulls(part.num_rows, pa.binary())
            same = np.zeros((part.num_rows, 2), np.int64)
            if len(some):
                joined = np.concatenate([sets[i] for i in some])
                at = np.append(0, np.cumsum(sizes[some])[:-1])
                same[some, 0] = np.add.reduceat(joined, at).view(np.int64)
                same[some, 1] = np.add.reduceat(mix(joined), at).view(np.int64)
                short = (joined >> np.uint64(32)).astype(np.uint32)
                least = np.empty((len(some), HASHES), np.uint32)
                for k in range(HASHES):
                    least[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], at)
                keys = np.empty((len(some), bands_each), np.uint64)
                for k in range(bands_each):
                    keys[:, k] = rolling(np.append(least[:, k * ROWS:(k + 1) * ROWS].astype(np.uint64),
                                                   np.full((len(some), 1), k, np.uint64), 1).ravel(), ROWS + 1)[::ROWS + 1]
                signs8 = (mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)
                place = np.full(part.num_rows, -1)
                place[some] = np.arange(len(some))
                where = pa.array(place, mask=place < 0)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands_each),
                                                 pa.array(keys.view(np.int64).ravel())).take(where)
                signs = pa.array([x.tobytes() for x in signs8], pa.binary()).take(where)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), pa.array(same[:, 0]), pa.array(same[:, 1]), bands, signs],
                ["doc_id", "n_shingles", "same_a", "same_b", "bands", "signature"])


def least_matches(percent: int, miss: float) -> np.ndarray:
    """For each number of hashes compared so far (in steps of ``BATCH``), the fewest that must agree.

    With fewer, the similarity reaches the threshold with a posterior probability below ``miss``. Under a uniform
    prior that probability is that of at most as many successes in one more trial than hashes compared.
    """
    t, out = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return np.array(out)


def _likely(a: np.ndarray, b: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of two signature tables may reach the threshold, and how many of their hashes agree.

    Most others fall out after the first batch.
    """
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, least in enumerate(needed):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[alive, part] == b[alive, part]).sum(1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive, matches


def _table(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _prune(batches: Iterator[pa.RecordBatch], needed: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.select(["a", "b"]).take(pa.array(_likely(_table(batch["sign_a"]), _table(batch["sign_b"]), needed)[0]))


def _other(doc: np.ndarray, comp: np.ndarray, block: np.ndarray, i: int, signs: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents after ``i`` in other components that may be like it, and how many hashes agree.

    Where there are two blocks, only those of the other one, as each block also stands alone in a row.
    """
    apart = (comp != comp[i]) & (doc > doc[i])
    other = np.flatnonzero(apart & (block != block[i]) if (block != block[0]).any() else apart)
    likely, matches = _likely(signs[other], np.broadcast_to(signs[i], (len(other), HASHES)), needed)
    return other[likely], matches


def _best(batches: Iterator[pa.RecordBatch], needed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document of one or two blocks, the pair with one of another component whose signatures agree most."""
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch["members"][row].values
            doc, comp, block = (members.field(k).to_numpy() for k in ("doc_id", "component", "block"))
            signs, a, b = _table(members.field("signature")), [], []
            for i in range(len(doc)) if (comp != comp[0]).any() else ():
                other, matches = _other(doc, comp, block, i, signs, needed)
                if len(other):
                    a.append(doc[i])
                    b.append(doc[other[matches.argmax()]])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch], needed: np.ndarray, length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the components of one or two blocks, from comparing all likely pairs on their full sets.

    Components that a link joins are one from then on, so there are fewer links than documents.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch["members"][row].values
            doc, comp, block = (members.field(k).to_numpy(zero_copy_only=False).copy() for k in ("doc_id", "component", "block"))
            if (comp == comp[0]).all():
                continue
            signs, a, b = _table(members.field("signature")), [], []
            sets = shingle_sets(words(members.field("text")), length)
            sizes = np.array([len(x) for x in sets])
            for i in range(len(doc)):
                other, _ = _other(doc, comp, block, i, signs, needed)
                if not len(other):
                    continue
                joined, own = np.concatenate([sets[j] for j in other]), sets[i]
                held = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                both = np.add.reduceat(held.astype(np.int64), np.append(0, np.cumsum(sizes[other])[:-1]))
                linked = other[(both > 0) & (100 * both >= percent * (sizes[i] + sizes[other] - both))]
                groups, first = np.unique(comp[linked], return_index=True)
                a += [doc[i]] * len(first)
                b += doc[linked[first]].tolist()
                comp[np.isin(comp, groups)] = comp[i]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a"):
            for near in slices(part, "text_b"):
                linked = []
                for x, y in zip(shingle_sets(words(near["text_a"]), length), shingle_sets(words(near["text_b"]), length)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield near.select(["a", "b"]).filter(pa.array(linked))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, miss: float = MISS) -> DataFrame:
    """Link documents whose sets of ``shingle``-word shingles reach ``percent`` % similarity (intersection by union).

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A document with fewer words than a
    shingle has all its words as the only one.

    :param docs: has ``doc_id`` and ``text``; other columns are ignored.
    :param miss: odds at which a linked pair may be lost in pruning. No pair is linked without comparing full sets.
    :return: for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links,
        itself included) and ``kept`` (whether that is its own). Texts that are null or have no words are linked with
        nothing. Rows of one id are one document. A row without an id is linked with nothing, kept, and has no component.
    """
    docs = texts_of(docs)
    needed, bands = least_matches(percent, miss), bands_for(percent)
    signed = checkpointed(docs.mapInArrow(
        lambda it: _signatures(it, shingle, bands),
        "doc_id bigint, n_shingles bigint, same_a bigint, same_b bigint, bands array<bigint>, signature binary"))
    filled = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    # one document for each different set
    least = filled.groupBy("n_shingles", "same_a", "same_b").agg(F.min("doc_id").alias("first"))
    copies = filled.select("doc_id", "n_shingles", "same_a", "same_b").join(least, ["n_shingles", "same_a", "same_b"]).filter(
        "first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    copies = checkpointed(copies)
    classes = filled.join(copies.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_anti")
    buckets = classes.select("doc_id", F.explode("bands").alias("key"))
    # buckets of one document hold no pair
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = checkpointed(buckets.join(shared, "key"))
    rank = buckets.groupBy("doc_id").agg(F.struct(F.sum("n").alias("n"), (-F.col("doc_id")).alias("least")).alias("rank"))
    centres = buckets.join(rank, "doc_id").groupBy("key").agg((-F.max("rank")["least"]).alias("a"))
    met = buckets.join(centres, "key").filter("a <> doc_id").groupBy("doc_id", "a").agg(F.count("*").alias("n"))
    nearest = met.groupBy("doc_id").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", F.col("doc_id").alias("b"))
    signatures = classes.select("doc_id", "signature")

    known = docs.filter("doc_id IS NOT NULL")

    def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return checkpointed(pairs.mapInArrow(lambda it: _verify(it, shingle, percent), "a bigint, b bigint"))

    for side in ("a", "b"):
        nearest = nearest.join(signatures.select(F.col("doc_id").alias(side), F.col("signature").alias(f"sign_{side}")), side)
    links = verified(nearest.mapInArrow(lambda it: _prune(it, needed), "a bigint, b bigint"), known)

    def mixed(rows: DataFrame) -> DataFrame:
        """Rows of buckets that hold several components so far, with their components."""
        placed = rows.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        return placed.join(keys.select("key"), "key")

    # most buckets are done with; what follows reads the others alone
    buckets = checkpointed(mixed(buckets).drop("component"))
    left = checkpointed(buckets.select("doc_id").distinct())
    left = F.broadcast(left) if left.count() <= BROADCAST else left
    signatures = checkpointed(signatures.join(left, "doc_id", "left_semi"))
    texts = checkpointed(known.join(left, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")))

    def members(told: DataFrame) -> DataFrame:
        """The documents of mixed buckets, by one or two blocks of a bucket, with what is ``told`` of each."""
        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
        return mixed(buckets).join(told, "doc_id").withColumn("block", own).withColumn(
            "other", F.explode(F.sequence(F.lit(0), blocks - 1))).groupBy(
            "key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")).agg(
            F.collect_list(F.struct("component", "block", *told.columns)).alias("members")).select("members")

    for _ in range(PASSES):
        found = verified(members(signatures).mapInArrow(lambda it: _best(it, needed), "a bigint, b bigint").distinct(), texts)
        if not found.head(1):
            break
        links = links.union(found)
    rest = members(signatures.join(texts, "doc_id")).mapInArrow(
        lambda it: _links(it, needed, shingle, percent), "a bigint, b bigint")
    groups = components(links.union(rest).union(copies)).withColumnRenamed("node", "doc_id")
    return signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Each document's group of near duplicates, of which the one with the smallest id is kept."""
    return near_duplicates(corpus_table(spark, location, "documents"))
