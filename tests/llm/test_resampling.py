import random

from pyspark.sql import functions as F

from repsheet.llm.resampling import gumbel_top, quality_sample


def test_good_documents_are_drawn(spark):
    """Made-up texts: good ones, ones with a run of signs, and ones with a rude word; a third of them labelled."""
    dice = random.Random(4)
    rows, labels, good = [], [], set()
    for i in range(1500):
        own = [f"w{dice.randrange(80)}" for _ in range(dice.randrange(20, 60))]
        kind = dice.choice(["good"] * 4 + ["signs", "rude"])
        own = [w + "$$$" for w in own] if kind == "signs" else own[:20] + ["Blockhead"] + own[20:] if kind == "rude" else own
        rows.append((i, " ".join(own), "x"))
        good |= {i} if kind == "good" else set()
        if i % 3 == 0:
            labels.append((i, int(kind != "signs"), int(kind == "rude")))
    rows += [(5000, None, None), (5001, "", ""), (None, "w1 w2", None)]
    labels += [(None, 1, 0), (1, None, 0), (2, 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    drawn = quality_sample(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    ids = {r.doc_id for r in drawn.collect()}
    assert len(good - ids) <= 0.02 * len(good) and len(ids - good - {5000, 5001, None}) <= 0.02 * len(good)
    assert {5000, 5001, None} <= ids


def test_long_documents_are_drawn_like_short_ones(spark):
    """Made-up texts from a large vocabulary, some of them long; those with signs are unwanted. A third is labelled."""
    dice = random.Random(5)
    rows, labels, long = [], [], set()
    for i in range(900):
        bad, size = i % 7 == 0, 5000 if i % 10 == 1 else 60
        text = " ".join(f"w{int(20_000 ** dice.random())}" for _ in range(size))
        rows.append((i, text + " $$$" if bad else text))
        if i % 3 == 0:
            labels.append((i, int(not bad), 0))
        elif size > 60 and not bad:
            long.add(i)
    drawn = quality_sample(spark.createDataFrame(rows, "doc_id long, text string"),
                           spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert len(long) > 40 and len(long - {r.doc_id for r in drawn.collect()}) <= 0.05 * len(long)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_sample(docs, none).count() == 3
    assert quality_sample(docs.limit(0), none).count() == 0


def test_gumbel_top_follows_weights(spark):
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit(1).cast("long").alias("version"),
                                      F.when(F.col("id") % 2 == 0, F.log(F.lit(3.0))).otherwise(0.0).alias("log_weight"))
    drawn = gumbel_top(rows, 3_000)
    even = drawn.filter("doc_id % 2 = 0").count()
    assert drawn.count() == 3_000 and 0.7 < even / 3_000 < 0.8
    keys = gumbel_top(rows, 60_000).orderBy(F.desc("key")).limit(3_000)
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in keys.collect()}
