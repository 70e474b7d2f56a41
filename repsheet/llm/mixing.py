"""Mixing sources to target weights.

The words of each source are laid out in one long row and cut into blocks of equal length. The mix is a list of slots,
dealt to output shards. Each source gets as many slots as its target needs; the shard of each slot is drawn at random
with a seed, so that the slots which a shard gets of each source are a multinomial draw, while the totals of the sources
are fixed. The slots of a source run through its blocks in the order of another pseudorandom permutation, and start
over only when every block has been used. All of it is arithmetic on indexes, so no source is gathered or sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repsheet.llm.tables import corpus_table
from repsheet.operators.ranges import checkpointed

WEIGHTS = (3, 1, 2)
SHARE = 1.5  # length of the mix as a share of the input
MOST = 2  # times that a source may be repeated
BLOCK = 64  # words
SHARD = 16_384  # slots, on average
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
GROUP = 5_000  # documents whose places are numbered together
BROADCAST_ROWS = 100_000  # sources; above it they are joined by shuffle
# Primes that step through a permutation; the first that doesn't divide its length is taken.
STEPS = (2_654_435_761, 4_294_967_291, 3_266_489_917)


def permuted(index: Column, length: Column) -> Column:
    """Where a pseudorandom permutation of ``0 .. length - 1`` takes ``index``."""
    step = F.coalesce(*[F.when(length % p != 0, F.lit(p)) for p in STEPS]) % length
    wide = lambda c: c.cast("decimal(19,0)")
    return ((wide(F.greatest(step, F.lit(1))) * wide(index) + wide(length / 3)) % wide(length)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Words that each source should give to the mix.

    Sources in code point order, null last, take the weights in turn and share ``share`` times all words. No source
    gives more than ``most`` times its size; what it can't give is shared among the others by weight, until none is
    above.

    :param sizes: ``source`` and ``size``.
    :return: ``source``, ``source_size``, ``target`` and ``place``, its number in order.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # a row for each source
    every = Window.partitionBy()
    by_room = Window.orderBy("room", "place").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "place", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    level = (share * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(by_room), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_room), F.lit(0)))
    # fill up the sources with least room for each unit of weight; the rest rise to one level
    filled = totals.withColumn("weight", weight).withColumn("room", most * F.col("source_size") / F.col("weight")).withColumn(
        "level", level).withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("room"), F.struct("room", "place"))).over(every))
    return filled.select("source", "source_size", "place", F.least(
        F.col("weight") * F.coalesce("level", F.col("room")), most * F.col("source_size").cast("double")).alias("target"))


def _joined(rows: DataFrame, targets: DataFrame) -> DataFrame:
    few = targets.count() <= BROADCAST_ROWS
    other = targets.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(other) if few else other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def lay_out(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Give each document its ``size``, its source's figures, and its ``start``: the words of its source before it."""
    sized = checkpointed(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("version"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    groups = max(1, sized.count() // GROUP)
    placed = _joined(sized, source_targets(sized, weights, share, most)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "version"), F.lit(groups)))
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("place", "part").agg(F.sum("size").alias("words")).withColumn(
        "offset", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    inside = Window.partitionBy("place", "part").orderBy("doc_id", "version").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["place", "part"]).select(
        "doc_id", "source", "version", "size", "source_size", "target", "place", (F.col("offset") + F.col("inside")).alias("start"))


def slots(laid: DataFrame, block: int = BLOCK, shard: int = SHARD, seed: int = SEED) -> DataFrame:
    """``shard`` and ``slot`` of each piece of the mix, and the source (``place``) and ``block`` that fill it."""
    sources = laid.filter("size > 0").groupBy("place").agg(F.first("source_size").alias("size"), F.first("target").alias("target"))
    sources = sources.withColumn("blocks", F.ceil(F.col("size") / block)).withColumn(
        "slots", F.round(F.col("target") * F.col("blocks") / F.col("size")).cast("bigint"))
    sources = sources.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard)).filter("slots > 0")
    # numbers are spread over all tasks in runs of the length of a shard, then written out there
    tasks = int(laid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = sources.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / shard)))).repartition(
        tasks, "place", "run")
    numbers = runs.withColumn("n", F.explode(F.sequence(
        F.col("run") * shard, F.least(F.col("slots"), (F.col("run") + 1) * shard) - 1)))
    drawn = numbers.withColumn("draw", F.xxhash64(F.lit(seed), "place", "n"))
    inside = Window.partitionBy("shard").orderBy("draw", "place", "n")
    return drawn.withColumn("shard", F.pmod("draw", "shards")).select(
        "shard", (F.row_number().over(inside) - 1).alias("slot"), "place", permuted(F.col("n") % F.col("blocks"), F.col("blocks")).alias("block"))


def mix_sources(laid: DataFrame, block: int = BLOCK, shard: int = SHARD, seed: int = SEED) -> DataFrame:
    """The mix as spans of documents.

    :param laid: what ``lay_out`` returns.
    :return: ``shard``, ``slot``, ``place`` of the source, ``start`` and ``doc_id`` of the document, and the words taken:
        ``n_words`` from ``first_word`` on. A slot may hold the end of one document and the start of the next.
    """
    begin, end = F.col("block") * block, (F.col("block") + 1) * block
    pieces = laid.filter("size > 0").select("place", "start", "doc_id", "version", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block")).withColumn(
        "first_word", F.greatest(begin - F.col("start"), F.lit(0))).withColumn(
        "n_words", F.least(end - F.col("start"), F.col("size")) - F.col("first_word")).drop("size")
    # written out from a row for each source, the slots look small to the optimizer, which would broadcast them
    return slots(laid, block, shard, seed).hint("merge").join(pieces, ["place", "block"]).drop("block")


def mixed_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The mix itself: ``shard``, ``slot``, ``doc_ids`` of the documents in the slot, in order, and its ``text``.

    Words are joined by one space. ``docs`` are those that were laid out, ``spans`` what ``mix_sources`` returns for them.
    """
    # without nulls, rows that were grouped by this key are joined by it where they are, so that texts move once
    key = [F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"), "version"]
    names = ["no_id", "id", "version"]
    texts = docs.withColumn("version", F.xxhash64("text")).select(*key, "text").dropDuplicates(names).select(
        *names, F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    # all spans of a document at once, so that its words are found once
    asked = spans.groupBy(*key).agg(F.collect_list(F.struct(
        "shard", "slot", "start", F.col("first_word").cast("int").alias("first"), F.col("n_words").cast("int").alias("n"))).alias("spans"))
    taken = asked.join(texts, names).select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"), F.explode(F.transform("spans", lambda s: F.struct(
        s["shard"].alias("shard"), s["slot"].alias("slot"), s["start"].alias("start"),
        F.array_join(F.slice("words", s["first"] + 1, s["n"]), " ").alias("text")))).alias("span"))
    parts = F.array_sort(F.collect_list(F.struct("span.start", "doc_id", "span.text")))
    return taken.groupBy("span.shard", "span.slot").agg(parts.alias("parts")).select(
        "shard", "slot", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", " ").alias("text"))


def mix_report(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    :param docs: has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    :return: for each row: ``doc_id``, ``size``, ``source_size``, ``target`` of its source, and ``taken``, at most twice
        ``size``. A null source is a source of its own. A text without words, or null, has size 0 and gives nothing.
        Repeated rows are mixed like others.
    """
    laid = checkpointed(lay_out(docs))
    taken = mix_sources(laid).groupBy("place", "start").agg(F.sum("n_words").alias("taken"))
    some = laid.filter("size > 0").join(taken, ["place", "start"], "left").unionByName(
        laid.filter("size = 0"), allowMissingColumns=True)
    return some.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Words that a mix of all documents, with set weights for the sources, takes from each."""
    return mix_report(corpus_table(spark, location, "documents"))
