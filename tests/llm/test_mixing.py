import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from repsheet.llm.mixing import lay_out, mix_report, mix_sources, mixed_texts, slots, source_targets


def expected_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, going = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-9 and going:
        total, shared = sum(weight[s] for s in going), left
        for s in list(going):
            target[s] += shared * weight[s] / total
            left -= shared * weight[s] / total
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                going.discard(s)
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    dice = random.Random(seed)
    sizes = {s: dice.choice([0, 10, 500, 90_000]) + dice.randrange(9) for s in ["a", "B", "é", "", None, "z1", "z2"][:2 + seed + 1]}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(expected_targets(sizes))


def test_mix_comes_near_targets(spark):
    dice = random.Random(8)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(dice.choice([0, 3, 90, 900]))), dice.choice(["a", "a", "a", "b", "c", None]), "x")
            for i in range(300)]
    rows += [rows[7], rows[8], (None, "no id here", "b", "y"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start string").repartition(3)
    got = mix_report(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    sums, target = defaultdict(int), {}
    for r in got:
        sums[r.target, r.source_size] += r.taken
    for (target, _), taken in sums.items():
        assert abs(taken - target) <= 65
    again = mix_report(docs.repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)


def test_texts_hold_the_words_of_their_spans(spark):
    docs = spark.createDataFrame([(i, " ".join(f"d{i}w{k}" for k in range(40 * i)), "ab"[i % 2]) for i in range(9)],
                                 "doc_id long, text string, source string")
    spans = mix_sources(lay_out(docs), shard=4)
    texts = {(r.shard, r.slot): r.text.split() for r in mixed_texts(docs, spans).collect()}
    want = defaultdict(list)
    for r in spans.orderBy("start").collect():
        want[r.shard, r["slot"]] += [f"d{r.doc_id}w{k}" for k in range(r.first_word, r.first_word + r.n_words)]
    assert texts == want
    shards = defaultdict(list)
    for shard, slot in texts:
        shards[shard].append(slot)
    assert all(sorted(own) == list(range(len(own))) for own in shards.values())


def test_shards_get_random_counts_of_each_source(spark):
    """The counts of a source in shards vary as in a random draw, and another seed gives another mix of the same size."""
    docs = spark.createDataFrame([(i, "w " * 64, "abc"[i % 3]) for i in range(6000)], "doc_id long, text string, source string")
    laid = lay_out(docs).persist()

    def counts(seed):
        return {(r.shard, r.place): r["count"] for r in slots(laid, shard=450, seed=seed).groupBy("shard", "place").count().collect()}

    first, other = counts(1), counts(2)
    assert first == counts(1) != other and sum(first.values()) == sum(other.values()) == 9000
    own = [n for (_, place), n in first.items() if place == 0]
    # 20 shards; a binomial draw of about 4000 slots has a deviation of 14 in each
    assert len(own) == 20 and 7 < statistics.pstdev(own) < 24


def test_no_rows(spark):
    assert mix_report(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_texts_are_shuffled_once(spark):
    """The texts, the spans and the slots: one shuffle each."""
    docs = spark.createDataFrame([(1, "a b"), (None, "c d"), (0, "e")], "doc_id long, text string").repartition(2)
    spans = docs.select(F.lit(0).alias("shard"), F.coalesce("doc_id", F.lit(7)).alias("slot"), F.lit(0).alias("start"), "doc_id",
                        F.xxhash64("text").alias("version"), F.lit(0).alias("first_word"), F.lit(2).alias("n_words"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = mixed_texts(docs, spans)
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        rows = {(r.slot, *r.doc_ids, r.text) for r in mixed.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {(1, 1, "a b"), (7, None, "c d"), (0, 0, "e")}
    assert plan.count("Exchange hashpartitioning") == 3
